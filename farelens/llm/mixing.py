"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a budget in words by its weight. A source whose budget holds all its words
is first taken whole, as often as that fits; such complete epochs come before any choice.
What is left of the budget goes to a weighted sample without replacement (Efraimidis and
Spirakis): each document draws an exponential key whose rate is its quality, and documents
are taken in the order of their keys until the budget is spent. The document at the end of
the budget gives its first words only, so a source meets its target to the word.

The sample needs a running total over a source in the order of its keys. No task sorts a
source for that: words are counted per range of keys, and only the range in which the
budget ends is counted again, finer, until it is a single key.

Keys come from a hash of the row and a seed, so reruns agree and the order or the number of
files does not matter.

Defined cases: documents without a source form one source, last in order; a null or
negative size is 0, a null quality 1; documents without words are never taken; rows that are
equal in all columns draw the same key, and where the budget ends at them they share what is
left, rounded down; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import stored
from farelens.operators.dims import sized_broadcast

WEIGHTS = (3, 1, 2)
#: The mix holds this multiple of all words, and a source is repeated this often at most.
SHARE, MOST_EPOCHS = 1.5, 2
#: Keys have 48 bits; they are counted by the first 12, by the next 12, and one by one.
KEY_BITS, LEVELS = 48, (36, 24, 0)
LEAST_QUALITY = 0.01


def word_count(text: Column) -> Column:
    """Words are runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: budgets by weight, none above ``most`` times its source.

    Budgets are ``least(most * source_size, level * weight)``, with the one level at which they
    add up. Sources are tried in the order in which a rising level fills them.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.col("place") % len(weights)).cast("int") + 1)
    limits = (
        sources.withColumn("place", F.expr("row_number() OVER (ORDER BY source NULLS LAST) - 1"))
        .withColumns({"weight": weight, "top": F.lit(float(most)) * F.col("source_size")})
        .withColumn("full_at", F.col("top") / F.col("weight"))
    )
    filling = "(ORDER BY full_at, place ROWS BETWEEN"
    levels = limits.selectExpr(
        "*",
        f"({float(share)}D * sum(source_size) OVER () - coalesce(sum(top) OVER {filling} UNBOUNDED PRECEDING AND 1 PRECEDING), 0))"
        f" / sum(weight) OVER {filling} CURRENT ROW AND UNBOUNDED FOLLOWING) AS level",
    )
    level = F.expr("coalesce(max(CASE WHEN level <= full_at THEN level END) OVER (), double('infinity'))")
    return levels.select("source", "source_size", F.least("top", F.col("weight") * level).alias("target"))


def sampling_key(row: Sequence[str], quality: Column, seed: int) -> Column:
    """The exponential key of a row as a whole number, smallest first.

    ``-ln(u) / quality`` is the key; ``1 - exp(-key)`` keeps the order and lies between 0 and 1.
    """
    u = (F.xxhash64(F.lit(seed), *row).bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / float(1 << 52)
    key = -F.log(u) / F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(LEAST_QUALITY))
    return F.least(F.floor(-F.expm1(-key) * float(1 << KEY_BITS)), F.lit((1 << KEY_BITS) - 1)).cast("long")


def budget_ends(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the key at which ``budgets.left`` words are reached.

    Returns ``source, at, left, tied``: the key, what is left for it, and the words that share it.
    """
    ends = budgets.select("source", F.lit(0).cast("long").alias("at"), "left")
    wider = KEY_BITS
    for shift in LEVELS:
        found = sized_broadcast(ends.select(F.col("source").alias("own"), "at", "left"))
        inside = F.col("source").eqNullSafe(F.col("own")) & (F.shiftright("key", wider) == F.col("at"))
        counted = (
            rows.join(found, inside)
            .groupBy("source", F.shiftright("key", shift).alias("next"))
            .agg(F.sum("size").alias("tied"), F.first("left").alias("left"))
        )
        before = "coalesce(sum(tied) OVER (PARTITION BY source ORDER BY next ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        reached = counted.withColumn("left", F.col("left") - F.expr(before)).where("left >= 0 AND left < tied")
        ends = stored(reached.select("source", F.col("next").alias("at"), "left", "tied"), "mix-ends")
        wider = shift
    return ends


def mix(
    docs: DataFrame,
    quality: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``docs`` plus ``source_size, target, taken``.

    ``docs`` has ``source``, ``size`` and any columns that tell rows apart. Sources take
    ``weights`` in turn. ``taken`` counts the words that enter the mix, repeats included.
    """
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    key = sampling_key(docs.columns, F.lit(1.0) if quality is None else quality, seed)
    rows = stored(docs.select("*", key.alias("mix_key")).withColumn("size", size), "mix-rows")
    keyed = rows.select("source", "size", F.col("mix_key").alias("key"))
    budgets = source_targets(keyed, weights, share, most)
    budgets = budgets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    budgets = stored(budgets.withColumn("left", F.least(left, F.col("source_size") - 1)), "mix-budgets")
    ends = budget_ends(keyed, budgets.where("source_size > 0")).select(F.col("source").alias("ending"), "at", F.col("left").alias("rest"), "tied")
    plan = budgets.join(ends, F.col("source").eqNullSafe(F.col("ending")), "left")
    plan = stored(plan.select(F.col("source").alias("mix_source"), "source_size", "target", "epochs", "at", "rest", "tied"), "mix-plan")
    part = F.when(F.col("mix_key") < F.col("at"), F.col("size")).when(
        F.col("mix_key") == F.col("at"), F.floor(F.col("rest") * (F.col("size") / F.col("tied")))
    )
    taken = (F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))).cast("long")
    found = rows.join(sized_broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")))
    return found.select(*docs.columns, "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents; those labelled as good are preferred, those labelled as bad come late."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).join(labels, "doc_id", "left")
    mixed = mix(rows, F.pow(F.lit(2.0), 2 * F.coalesce("quality", F.lit(0.5)) - 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
