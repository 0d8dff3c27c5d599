"""Allow and block verdicts for URLs from a list of host and path rules.

The rules become an Arrow file sorted by the 64-bit xxhash of each rule's full string.
Spark ships the file to every machine, where tasks map it into memory: the list costs one
copy on disk per machine however many tasks read it. Each URL is looked up under every
string that a fitting rule could have (each parent domain, each path prefix of a length
that some rule has) by binary search over the digests, and a hit counts only if the stored
string is equal, so colliding digests do no harm.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.llm.storage import table
from crmlake.session import scratch_path

#: Rules per index file; longer lists get several files, of about 300 MB each.
RULES_PER_FILE = 4_000_000

#: The house rules: verdict, host and path prefix.
HOUSE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def build_index(rules: DataFrame) -> list[str]:
    """Ship ``rules`` (``host``, ``path``, ``verdict``) to all machines; the files' names."""
    spark = rules.sparkSession
    key = F.concat(F.coalesce("host", F.lit("")), F.coalesce("path", F.lit("")))
    # "block" sorts after "allow", so it wins where a rule is listed with both.
    listed = rules.groupBy(key.alias("rule")).agg(F.max("verdict").alias("verdict"))
    rows = listed.select(F.xxhash64("rule").alias("digest"), "rule", "verdict").orderBy("digest").toLocalIterator()
    schema = pa.schema([("digest", pa.int64()), ("rule", pa.string()), ("verdict", pa.string())])
    names = []
    for block in batched(rows, RULES_PER_FILE):
        columns = [pa.array(column, kind.type) for column, kind in zip(zip(*block), schema)]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, schema) as file:
            file.write_table(pa.table(columns, schema=schema), max_chunksize=len(block))
        path = scratch_path(spark, "url-rules")
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
        out.write(bytearray(sink.getvalue()))
        out.close()
        spark.sparkContext.addFile(path)
        names.append(path.rsplit("/", 1)[-1])
    return names


def find(index: pa.RecordBatch, digests: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Row of ``index`` that holds each text, or -1."""
    stored = index.column("digest").to_numpy()
    found = np.full(len(digests), -1)
    open_ = np.arange(len(digests))
    at = np.searchsorted(stored, digests)
    while len(open_):
        hit = (at < len(stored)) & (stored[np.minimum(at, len(stored) - 1)] == digests[open_])
        open_, at = open_[hit], at[hit]
        same = pc.equal(index.column("rule").take(pa.array(at)), texts.take(pa.array(open_))).to_numpy(zero_copy_only=False)
        found[open_[same]] = at[same]
        open_, at = open_[~same], at[~same] + 1  # the next rule may share the digest
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains of it where the path starts with the rule's
    path; the longest fitting rule decides (of equally long ones, that with the longer
    host), and ``default`` where none fits. A null URL or one without ``://`` has an empty
    host and path and gets the default. Columns of these four names are replaced, all
    others are carried along, so select the wanted ones first.
    """
    lengths = sorted(r[0] for r in rules.select(F.length(F.coalesce("path", F.lit("")))).distinct().collect())
    names = build_index(rules)
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    pages = pages.select(*[c for c in pages.columns if c not in ("rule", "verdict")])
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
        lambda prefix: prefix.isNotNull(),
    )
    # Hosts from long to short: among equally long rules the first found has the longer host.
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    probes = pages.withColumn("__keys", keys)
    probes = probes.withColumn("__digests", F.transform("__keys", lambda key: F.xxhash64(key)))

    carried = pages.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0) for name in names]
        for batch in batches:
            texts = batch.column("__keys")
            owner, texts = pc.list_parent_indices(texts).to_numpy(), texts.flatten()
            digests = batch.column("__digests").flatten().to_numpy()
            size = pc.utf8_length(texts).to_numpy()
            rule, verdict = [None] * len(batch), [default] * len(batch)
            longest = [-1] * len(batch)
            for index in files:
                found = find(index, digests, texts)
                for i in np.flatnonzero(found >= 0):
                    row = owner[i]
                    if size[i] > longest[row]:
                        longest[row] = size[i]
                        rule[row] = texts[i].as_py()
                        verdict[row] = index.column("verdict")[found[i]].as_py()
            columns = [batch.column(c) for c in carried]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*carried, "rule", "verdict"]
            )

    schema = T.StructType([*pages.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return probes.mapInArrow(judge, schema)


def page_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The house rules applied to every crawled page."""
    rules = spark.createDataFrame(HOUSE_RULES, "verdict string, host string, path string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
