"""Vocabularies of the contact report's derived columns, kept as plain data.

The values below must match the report's definition exactly (case, spaces and order
included); the general operators in ``crmlake.functions.rules`` apply them.
"""

from __future__ import annotations

# Ordered arms of the consolidated-specialty rule on the specialty picklist, as
# (kind, input values, output). The first matching arm wins; anything else is "Unknown".
SPECIALTY_ARMS = [
    ("in", ("Internal Medicine", "Primary Care", "Family Practice"), "Primary Care"),
    ("null", None, "Unknown"),
    ("in", ("Emergency Medicine",), "ED"),
    ("in", ("Palliative Care",), "Palliative Care"),
    ("in", ("Radiology, Diagnostic",), "Radiology"),
    ("in", ("Weight Loss", "Nutritionist"), "Weight Management"),
    ("in", ("Gastroenterology",), "GI"),
    ("in", ("Obstetrics and Gynecology (OB-GYN)", "Gynecology", "Gynecologic Oncology"), "OB-GYN"),
    ("like_all", ("Women%", "%Health"), "OB-GYN"),
    ("in", ("Oncology", "Radiation Oncology", "Oncology, Surgical"), "Oncology"),
    ("in", ("Other", "Preventative Medicine", "Digestive Disease", "Infectious Diseases"), "Other"),
    ("in", ("Podiatric Medicine (Podiatry)", "Podiatric Medicine"), "Podiatry"),
    (
        "in",
        (
            "Concierge Medicine",
            "Family Practice",
            "Internal Medicine",
            "Primary Care",
            "General Practice",
            "Geriatric Medicine",
        ),
        "Primary Care",
    ),
    ("in", ("Physical Medicine and Rehabilitation",), "Rehab"),
    ("in", ("Surgery, Vascular", "Surgery, General"), "Surgery, General"),
    ("in", ("Orthopedic Surgery", "Surgery - Orthopedic Surgery", "Surgery, Hand"), "Surgery, Orthopedics"),
    ("in", ("Neurological Surgery", "Surgery, Spine"), "Surgery, Spine/Neuro"),
    ("in", ("Urology", "Surgery, Urology"), "Urology"),
    ("in", ("Surgery, Thoracic",), "Surgery, Thoracic  & Cardiovascular"),
    (
        "keep",
        (
            "Cardiology",
            "Dental",
            "Dermatology",
            "Hematology",
            "Nephrology",
            "Neurology",
            "Pulmonology",
            "Rheumatology",
            "Sleep Medicine",
            "Sports Medicine",
            "Urgent Care",
            "Urogynecology",
            "Veterinary",
            "Otorhinolaryngology (Ear, Nose & Throat)",
            "Pain Management",
            "Endocrinology and Metabolism",
            "Allergy & Immunology",
            "Pediatrics",
            "Psychiatry",
            "Plastic Surgery",
            "Ophthalmology",
            "Surgery, Colon and Rectal",
        ),
        None,
    ),
]
SPECIALTY_DEFAULT = "Unknown"

# Site names folded into their parent organisation for the EHR application label.
EHR_ALIASES = {
    "Harbor Valley Health - Eastside": "Harbor Valley Health",
    "Harbor Valley Health - Westside": "Harbor Valley Health",
    "Harbor Valley Health (FKA Harbor Community Hospital)": "Harbor Valley Health",
    "Cedar Ridge Medical - Oncology": "Cedar Ridge Medical",
    "Granite Peak Care - Lakeview": "Granite Peak Care",
    "Granite Peak Care - Summit Clinic": "Granite Peak Care",
    "Willow Creek SEMG - 1200 Alder St": "Willow Creek SEMG",
    "Willow Creek SEMG - Riverside - OBGYN": "Willow Creek SEMG",
    "Foxhill Physicians North": "Foxhill Physicians",
    "Foxhill Physicians South": "Foxhill Physicians",
    "Juniper Health Orthopedics": "Juniper Health",
    "Juniper Health Downtown": "Juniper Health",
}
EHR_PREFIX = "EHR - "

# The product line assumed for contacts that record none: the flagship live service.
DEFAULT_PRODUCT = "Live Service"

# Contact statuses and on-hold fee values of the in-service flag.
ACTIVE_STATUSES = ("Ramp Up", "Steady State")
ON_HOLD_STATUSES = ("On Hold: Ramp Up", "On Hold: Steady State")
FEE_CHARGED = "Yes"
FEE_EXCLUDED = "Quality / Service"

# Developer name of the contact record type the provider report selects.
PROVIDER_RECORD_TYPE = "Provider_Contact"

# Text the lake uses for a missing cell.
NULL_TOKEN = "None"
