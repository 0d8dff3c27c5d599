"""Reading exports, landing and scanning lake snapshots, and loading warehouse tables."""
