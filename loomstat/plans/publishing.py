"""The corpus jobs published as text, and all raw tables loaded as clean ones.

Each run writes below a new folder and lists itself in the ``published`` table of its root only
when it is complete. :func:`latest` names the newest complete run, so a run replaces the one
before for all readers at once and a failed run replaces nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans import corpus
from loomstat.plans.models import KEY
from loomstat.plans.passengers import split_passengers
from loomstat.session import fresh_folder
from loomstat.sources import writers as W
from loomstat.sources.runs import latest, mark_complete
from loomstat.sources.tables import read_table
from loomstat.sources.wiki import corpus_files

WORD, PAIR = ("token",), ("w1", "w2")
#: Jobs published as ``key<TAB>n`` lines, with their key columns and line order (none: by key).
TAB_OUTPUTS = {
    "raw_word_count": (corpus.raw_word_count, WORD, None),
    "raw_pair_count_joined": (corpus.raw_pair_count_joined, ("pair_key",), None),
    "long_word_number_count": (corpus.long_word_number_count, WORD, None),
    "word_band_1000": (corpus.word_band_1000, WORD, None),
    "pair_band_1000": (corpus.pair_band_1000, PAIR, None),
    "top100_words_ascending": (corpus.top100_words_ascending, WORD, ("n", "token")),
    "top100_number_word_pairs": (corpus.top100_number_word_pairs, PAIR, ("n",)),
}
#: Jobs published as ``(key,n)`` lines, in ascending order of the last entry.
TUPLE_OUTPUTS = {
    "long_letter_run_count": (corpus.long_letter_run_count, WORD, WORD),
    "digit_run_count": (corpus.digit_run_count, WORD, WORD),
    "letter_word_band": (corpus.letter_word_band, WORD, WORD),
    "source_pair_band": (corpus.source_pair_band, PAIR, PAIR),
    "top100_letter_words": (corpus.top100_letter_words, WORD, ("rank",)),
    "first100_number_word_pairs": (corpus.first100_number_word_pairs, PAIR, PAIR),
}


def output_size(spark: SparkSession, path: str, name: str, total: Column) -> DataFrame:
    """One row ``(output, lines, total)`` counted in the published text."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("total")).select(
        F.lit(name).alias("output"), "lines", "total"
    )


def publish_corpus_outputs(spark: SparkSession, folder: str, shards: Sequence[str] | None = None, root: str | None = None) -> DataFrame:
    """Publish every corpus job over the chosen shard folders (all by default) as text.

    Returns lines and the sum of all counts per output. The chosen files are de-duplicated once
    and stored; all jobs read that table.
    """
    root, run = root or fresh_folder(spark, "published"), f"run-{uuid.uuid4().hex[:12]}"
    files = corpus_files(spark, folder, ("file_id", "shard", "path", "text", "landed_at"))
    if shards is not None:
        files = files.where(F.col("shard").isin(list(shards)))
    chosen = fresh_folder(spark, "chosen-files")
    files.write.parquet(f"{chosen}/wiki_files.parquet")

    reports = []
    for name, (job, keys, order) in TAB_OUTPUTS.items():
        path = f"{root}/{run}/{name}"
        W.write_tsv(job(spark, chosen), path, keys, order, mode="errorifexists")
        reports.append(output_size(spark, path, name, F.regexp_extract("value", r"\t([0-9]+)\z", 1).cast("bigint")))
    path = f"{root}/{run}/neighbour_stripes"
    W.write_stripes(corpus.neighbour_stripes(spark, chosen), path, mode="errorifexists")
    neighbours = F.from_json(F.regexp_extract("value", r"\t([^\t]*)\z", 1), "map<string,bigint>")
    reports.append(output_size(spark, path, "neighbour_stripes", F.aggregate(F.map_values(neighbours), F.lit(0).cast("bigint"), lambda a, b: a + b)))
    for name, (job, keys, order) in TUPLE_OUTPUTS.items():
        path = f"{root}/{run}/{name}"
        W.write_tuples(job(spark, chosen), path, keys, order, ascending=True, mode="errorifexists")
        reports.append(output_size(spark, path, name, F.regexp_extract("value", r",([0-9]+)\)\z", 1).cast("bigint")))
    mark_complete(spark, root, run)
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def passenger_faults() -> Column:
    """The names of the columns whose codes a manifest row has wrong, joined by commas."""
    wrong = {
        "Survived": ~F.col("Survived").isin(0, 1),
        "Pclass": ~F.col("Pclass").isin(1, 2, 3),
        "Sex": ~F.col("Sex").isin("male", "female"),
        "Age": F.coalesce(F.col("Age") < 0, F.lit(False)),
        "Fare": F.coalesce(F.col("Fare") < 0, F.lit(False)),
    }
    return F.concat(F.lit("invalid "), F.concat_ws(", ", *[F.when(F.coalesce(bad, F.lit(True)), name) for name, bad in wrong.items()]))


def load_inputs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all raw tables as clean ones and account for every row.

    Repeated deliveries of a file or a run are dropped; manifest rows with invalid codes and
    respondents missing from the other survey sheet go to ``quarantine/<table>`` with a reason.
    """
    root, run = root or fresh_folder(spark, "inputs"), f"run-{uuid.uuid4().hex[:12]}"
    raw = {name: read_table(spark, folder, name) for name in ("wiki_files", "passengers", "survey_raw", "survey_prep", "job_runs")}
    accepted, rejected = split_passengers(raw["passengers"])
    clean = {"passengers": accepted}
    bad = {"passengers": rejected.withColumn("reason", passenger_faults())}
    for name, other in (("survey_raw", "survey_prep"), ("survey_prep", "survey_raw")):
        ids = raw[other].select(KEY)
        clean[name] = raw[name].join(ids, KEY, "left_semi")
        bad[name] = raw[name].join(ids, KEY, "left_anti").withColumn("reason", F.lit(f"not in {other}"))
    repeats = {}
    for name, key in (("wiki_files", "file_id"), ("job_runs", "run_id")):
        clean[name] = raw[name].dropDuplicates([key])
        repeats[name] = raw[name].groupBy(key).agg((F.count(F.lit(1)) - 1).alias("_n")).select(F.coalesce(F.sum("_n"), F.lit(0)))

    report = None
    for name, table in clean.items():
        path, quarantine = f"{root}/{run}/{name}", f"{root}/{run}/quarantine/{name}"
        if name == "wiki_files":
            W.write_by_shard(table, path)
        else:
            table.write.parquet(path)
        if name in bad:
            bad[name].write.parquet(quarantine)
        count = F.count(F.lit(1))
        row = raw[name].agg(count.alias("rows_read")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (repeats[name].scalar() if name in repeats else F.lit(0)).cast("bigint").alias("repeats_dropped"),
            (spark.read.parquet(quarantine).select(count).scalar() if name in bad else F.lit(0)).cast("bigint").alias("rejected"),
            spark.read.parquet(path).select(count).scalar().alias("rows_written"),
        )
        report = row if report is None else report.unionByName(row)
    mark_complete(spark, root, run)
    return report
