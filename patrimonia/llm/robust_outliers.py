"""Documents whose statistics lie far from those of their language and source.

Each group's centre and covariance are minimum-covariance-determinant
estimates: starting from quartiles, the closest three quarters of the group
are found and measured again, which never raises the determinant. Quantiles
and moments are aggregates that combine before the shuffle, so a source with a
third of all rows costs no more than the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept, read_table
from patrimonia.llm.text_statistics import COUNTS, count_texts

HALF = 0.75
STEPS = 6
SMALLEST_GROUP = 60
#: Chance that a regular document of a normal population is rejected.
REJECTED = 1e-6
#: Each measure, and the smallest spread that counts for it. Most texts have
#: no symbol and no repetition at all, which would make any a far outlier.
MEASURES: dict[str, tuple[str, float]] = {
    "word length": ("ln(word_chars / n_words)", 0.03),
    "symbols": ("ln(1 + n_symbols / n_words)", 0.05),
    "repeated words": ("sqrt(n_repeat_words / n_words)", 0.15),
    "repeated lines": ("ln(1 + n_dup_lines)", 0.35),
}


def chi_square(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return high


def inverted(floors: list[float], factor: float) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Inverse covariance of each group, from its moments."""

    def run(groups: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(floors)
        for rows in groups:
            if len(rows):
                spread = np.stack(rows["spread"]).reshape(-1, n, n) * factor + np.diag(np.square(floors))
                rows["inverse"] = list(np.linalg.inv(spread).reshape(-1, n * n))
                yield rows[["lang_group", "source_group", "centre", "inverse"]]

    return run


def distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(n)]
    return sum((away[i] * away[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def grouped(points: DataFrame, smallest: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the group that each is judged by, and the rows that each
    of these groups is measured on.

    A row is judged by its language and source, or where those have few rows by
    its whole language, or else by the whole table. Thus the rows of a small
    source never define alone what is regular.
    """
    by = ["lang_group", "source_group"]
    sources = points.groupBy(*by).agg(F.count(F.lit(1)).alias("by_source"))
    langs = sources.groupBy("lang_group").agg(F.sum("by_source").alias("by_lang"))
    source = F.when(F.col("by_source") >= smallest, F.col("source_group")).otherwise("any")
    lang = F.when(F.col("by_lang") >= smallest, F.col("lang_group")).otherwise("any")
    judge = F.struct(lang.alias("lang_group"), source.alias("source_group")).alias("judge")
    groups = kept(sources.join(langs, "lang_group").select(*by, judge))
    judged = points.join(groups, by).select("doc_id", "x", "judge.*")

    every = [F.lit("any").alias(name) for name in by]
    wider = F.array(F.struct(*by), F.struct("lang_group", every[1]), F.struct(*every))
    used = groups.select("judge").distinct()
    holds = groups.select(*by, F.explode(wider).alias("judge")).join(used, "judge")
    holds = kept(holds.groupBy(*by).agg(F.collect_list("judge").alias("judges")))
    members = points.join(holds, by).select("x", F.explode("judges").alias("judge")).select("x", "judge.*")
    return judged, members


def outlier_distances(points: DataFrame, floors: list[float], smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``doc_id`` and squared distance from the robust centre of its group, for
    rows of ``doc_id``, ``lang_group``, ``source_group`` and measures ``x``."""
    n, by = len(floors), ["lang_group", "source_group"]
    judged, members = grouped(kept(points), smallest)
    members = kept(members)
    inner = chi_square_quantile(HALF, n)
    factor = HALF / chi_square(inner, n + 2)  # the closest rows look narrower than all
    schema = "lang_group string, source_group string, centre array<double>, inverse array<double>"

    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(n)]
    width = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) for i in range(n)]
    spread = F.array(*(width[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n)))
    centre = F.array(*(F.col(f"q{i}")[1] for i in range(n)))
    start = members.groupBy(*by).agg(*quartiles).select(*by, centre.alias("centre"), spread.alias("spread"))
    estimates = start.mapInPandas(inverted(floors, 1.0), schema)

    centre = F.array(*(F.avg(F.col("x")[i]) for i in range(n))).alias("centre")
    pairs = (F.covar_pop(F.col("x")[min(i, j)], F.col("x")[max(i, j)]) for i in range(n) for j in range(n))
    spread = F.array(*pairs).alias("spread")
    for _ in range(STEPS):
        measured = members.join(kept(estimates), by).select(*by, "x", distance(n).alias("distance"))
        limits = measured.groupBy(*by).agg(F.percentile_approx("distance", HALF, 1000).alias("limit"))
        # Stored first, so that the planner knows their size and broadcasts them.
        closest = measured.join(kept(limits), by).where("distance <= limit")
        estimates = closest.groupBy(*by).agg(centre, spread).mapInPandas(inverted(floors, factor), schema)
    return judged.join(kept(estimates), by).select("doc_id", distance(n).alias("distance"))


def judge_documents(docs: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rule with fewer than 50 words, or if more than
    half of them stand in repeated runs of three. The others are rejected if
    they lie farther from the robust centre of their language and source than
    one regular document in a million. Those of a source with few rows are held
    against their whole language, or the whole table if that has few too. Null languages and sources form groups
    of their own. A null text has no words and fails the base rule. Rows
    without an id, or with the id of another row, are judged one by one. An
    empty table gives an empty table.
    """
    group = [F.coalesce(F.concat(F.lit("="), c), F.lit("none")).alias(f"{c}_group") for c in ("lang", "source")]
    schema = "doc_id long, lang_group string, source_group string, row long, " + ", ".join(f"{c} long" for c in COUNTS)
    texts = docs.select(F.col("doc_id").cast("long"), *group, F.monotonically_increasing_id().alias("row"), "text")
    counted = kept(texts.mapInArrow(count_texts, schema))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    measures = F.array(*(F.expr(e) for e, _ in MEASURES.values())).alias("x")
    points = counted.where(~failed).select(F.col("row").alias("doc_id"), "lang_group", "source_group", measures)
    far = outlier_distances(points, [floor for _, floor in MEASURES.values()], smallest)
    limit = chi_square_quantile(1 - REJECTED, len(MEASURES))
    judged = counted.join(far.withColumnRenamed("doc_id", "row"), "row", "left")
    verdict = ~failed & F.coalesce(F.col("distance") <= limit, F.lit(False))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), verdict.alias("kept"), "distance")


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored document."""
    return judge_documents(read_table(spark, folder, "documents"))
