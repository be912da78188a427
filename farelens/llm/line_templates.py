"""Removal of recurring lines with a log-template tree.

Every line is sorted into a tree of fixed depth: by its number of tokens, then by its
leading tokens, with numbers generalised. A leaf has as many templates as its lines need:
the line that most texts carry is the first, the lines that agree with it in enough of their
other tokens are its group, and the rest is grouped the same way until nothing is left that
could recur. So names, dates and changed words do not hide a notice that many documents
carry, nor does one notice hide another. Groups that recur in enough different texts are
dropped: many texts for a short line, two for a long passage. A group that ``LEAST_TEXTS``
texts carry is a notice and goes everywhere. One that fewer carry is a passage which texts
took from each other, and stays in one of them, so nothing is lost from the whole.

Lines that agree enough share all tokens of at least one list of places, so only lines that
share one are compared, and all templates that no stronger line can claim are settled at once.

Copies of a whole text count once, so a text does not lose its lines for being copied.
Counts combine before each shuffle, and common leaves are looked up by broadcast.

Defined cases: lines with fewer than ``LEAST_TOKENS`` tokens are too short to tell and
stay; a null text is empty and has no lines; repeated rows are treated alike.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import hot_lookup, located, stored
from farelens.operators.dims import sized_broadcast

LEADING = 3
LEAST_TOKENS = 5
#: Different texts in which a template of at most ``SHORT`` tokens must occur to be dropped.
LEAST_TEXTS, SHORT = 10, 10
#: A passage of so many tokens is no coincidence: two texts are enough.
LONG = 51
#: Share of the tokens after the leading ones that must agree with the template.
AGREEMENT = 0.6
#: Up to so many tokens after the leading ones, every choice of enough places is a list of its own.
ALL_CHOICES = 7


def _tokens(line: Column) -> Column:
    """Tokens of a line, with every number written as 0."""
    return F.split(F.regexp_replace(F.trim(line), "[0-9]+", "0"), " +")


def _needed(size: Column, least_texts: int) -> Column:
    """Different texts in which a line of ``size`` tokens must occur: fewer, the longer it is."""
    falling = F.ceil(least_texts - (least_texts - 2) * (size - SHORT) / (LONG - SHORT))
    return F.least(F.lit(least_texts), F.greatest(F.lit(2), falling))


def _marks(tokens: Column) -> Column:
    """A line's size, its leaf of the tree and its identity; none for a short one."""
    leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING))
    return F.when(F.size(tokens) >= LEAST_TOKENS, F.struct(F.size(tokens).alias("size"), leaf.alias("leaf"), F.xxhash64(tokens).alias("line")))


def _keys(leaf: Column, tokens: Column) -> Column:
    """One key for each list of places; two lines that agree enough have one in common."""
    rest = F.size(tokens) - LEADING
    parts = rest - F.ceil(AGREEMENT * rest) + 1
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: F.sequence(F.floor(k * rest / parts), F.floor((k + 1) * rest / parts) - 1))
    choices = [[list(c) for c in combinations(range(n), ceil(AGREEMENT * n))] for n in range(LEAST_TOKENS - LEADING, ALL_CHOICES + 1)]
    chosen = F.get(F.lit(choices).cast("array<array<array<long>>>"), rest - (LEAST_TOKENS - LEADING))
    places = F.when(rest <= ALL_CHOICES, chosen).otherwise(blocks)
    return F.transform(places, lambda p: F.xxhash64(leaf, p, F.transform(p, lambda k: F.get(tokens, (k + LEADING).cast("int")))))


def _templates(rows: DataFrame, same: DataFrame, least_texts: int) -> DataFrame:
    """``line, template, n`` of each different line; a line that agrees with no other is its own template."""
    leaves = stored(same.groupBy("leaf").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1"), "shared-leaves")
    shared = hot_lookup(same, leaves, "leaf", "lines", same.count())
    marks = shared.groupBy("at.file", "at.row").agg(F.collect_list(F.struct("at.line_no", "leaf", "line", "texts")).alias("marks"))
    met = rows.join(marks.hint("shuffle_hash"), ["file", "row"]).select(F.split("text", "\n").alias("lines"), "marks")
    read = F.transform("marks", lambda m: F.struct(m["leaf"].alias("leaf"), m["line"].alias("line"), m["texts"].alias("texts"), _tokens(F.get("lines", m["line_no"])).alias("tokens")))
    known = stored(met.select(F.inline(read)), "shared-lines")

    keys = stored(known.select("line", "texts", F.size("tokens").alias("size"), F.explode(_keys(F.col("leaf"), F.col("tokens"))).alias("key")), "keys")
    met = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("texts").alias("all_texts")).where("n > 1"), "met-keys")
    total = keys.count()
    keys = hot_lookup(keys, met, "key", "n", total)
    # Only a line with enough texts around it can be the template of a recurring group.
    around = keys.groupBy("line", "texts", "size").agg(F.sum(F.col("all_texts") - F.col("texts")).alias("others"))
    around = around.select("line", (F.col("texts") + F.col("others") >= _needed(F.col("size"), least_texts)).alias("leads"))
    keys = keys.select("key", "line", "texts").join(around, "line")

    done = same.select("line", F.col("line").alias("template")).limit(0)
    while True:
        first = F.max(F.when(F.col("leads"), F.struct("texts", "line")))["line"]
        leads = stored(keys.groupBy("key").agg(first.alias("lead"), F.count(F.lit(1)).alias("n")).where("lead IS NOT NULL AND n > 1"), "leads")
        # Keys that no line leads, or that one line has for itself, can never group anything again.
        keys = stored(hot_lookup(keys, leads, "key", "n", total).drop("n"), "open-keys")
        pairs = stored(keys.select("line", "lead").distinct(), "pairs")
        n_pairs = pairs.count()
        if not n_pairs:
            break
        settled = pairs.groupBy("line").agg(F.min(F.col("line") == F.col("lead")).alias("first")).where("first").select(F.col("line").alias("lead"))
        sizes = pairs.groupBy("lead").agg(F.count(F.lit(1)).alias("n"))
        settled = sized_broadcast(stored(settled.join(sizes, "lead"), "settled-ids"))
        settled = known.select(F.col("line").alias("lead"), F.col("tokens").alias("template")).join(settled, "lead")
        near = hot_lookup(pairs, stored(settled, "settled"), "lead", "n", n_pairs).join(known.select("line", "tokens"), "line")
        agree = F.size(F.filter(F.zip_with("tokens", "template", lambda a, b: a == b), lambda same: same)) - LEADING
        near = near.where(agree >= AGREEMENT * (F.size("tokens") - LEADING))
        grouped = stored(near.groupBy("line").agg(F.min("lead").alias("template")), "grouped")
        done = done.unionByName(grouped)
        keys = keys.drop("lead").join(grouped, "line", "left_anti")
        open_lines = stored(keys.select("line").distinct(), "open-lines")
        known = stored(known.join(sized_broadcast(open_lines), "line", "left_semi"), "shared-lines")
    return same.join(done, "line", "left").select("line", F.coalesce("template", "line").alias("template"), "n")


def recurring_lines(rows: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``file, row, line_no`` of each line to drop: its template recurs in ``least_texts`` texts if short, in two if long."""
    marks = F.transform(F.transform(F.split("text", "\n"), _tokens), _marks)
    lines = rows.where("text != ''").select("file", "row", F.xxhash64("text").alias("of"), F.posexplode(marks).alias("line_no", "mark"))
    lines = stored(lines.where("mark IS NOT NULL").select("file", "row", "of", "line_no", "mark.*"), "lines")
    texts = lines.groupBy("leaf", "size", "of").agg(F.count(F.lit(1)).alias("n")).groupBy("leaf", "size")
    common = texts.agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n")).where(F.col("texts") >= _needed(F.col("size"), least_texts))
    total = lines.count()
    found = stored(hot_lookup(lines, stored(common.select("leaf", "n"), "leaves"), "leaf", "n", total).drop("n"), "leaf-lines")

    # Only one place of each different line in a common leaf is read again as tokens.
    same = found.groupBy("leaf", "line", "of").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("file", "row", "line_no")).alias("at"))
    same = same.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"), F.min("at").alias("at"))
    templates = stored(_templates(rows, stored(same, "different-lines"), least_texts), "templates")
    met = hot_lookup(found, templates, "line", "n", total).drop("n")
    each = met.groupBy("template", "size", "of").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    recurring = each.groupBy("template", "size").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"), F.min(F.struct("of", "line_no")).alias("first")
    ).where(F.col("texts") >= _needed(F.col("size"), least_texts))
    stays = F.when(F.col("texts") < least_texts, F.col("first")).alias("stays")
    found = hot_lookup(met, stored(recurring.select("template", "n", stays), "recurring"), "template", "n", total)
    return found.where(~F.struct("of", "line_no").eqNullSafe(F.col("stays"))).select("file", "row", "line_no")


def drop_recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_dropped``; ``text`` keeps all other lines."""
    rows = located(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    drops = recurring_lines(rows, least_texts).groupBy("file", "row").agg(F.collect_set("line_no").alias("drops"))
    found = rows.join(drops.hint("shuffle_hash"), ["file", "row"], "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, k: ~F.array_contains("drops", k)), "\n")
    return found.select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text") == "", 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the notices and passages that recur across them."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
