"""Basket analysis: frequent emoji sets and association rules.

A basket is the set of distinct emoji of one emoji text; ``N`` is the number of emoji texts.
Thresholds compare integer counts (``1000*x >= N``; lift >= 0.8 as ``5*x*N >= 4*a*c``) in
38-digit decimals, so they are exact and cannot overflow.

Pairs are counted directly: equal baskets are first collapsed into one with their number, infrequent
emoji are dropped from each (a pair can only be frequent if both of its emoji are), then each different
basket emits its pairs, which combine map-side.  Sets of any length use MLlib's distributed FP-Growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emolens.functions import text as T

_DEC = "decimal(38,0)"


def baskets(emoji_texts: DataFrame) -> DataFrame:
    """``text_id`` and ``items``: the sorted distinct emoji of each emoji text."""
    return emoji_texts.select("text_id", T.unique_emojis("emoji_arr").alias("items"))


def _min_count_ok(count_col, n, min_support: float):
    """``count >= min_support * N`` evaluated exactly for decimal-representable supports."""
    num, den = _as_fraction(min_support)
    return F.col(count_col).cast(_DEC) * den >= F.lit(num).cast(_DEC) * n


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(repr(x))
    return f.numerator, f.denominator


def item_counts(sets: DataFrame) -> DataFrame:
    """In how many baskets each emoji is; ``sets`` has different baskets (``items``) and the ``number`` of each."""
    return sets.select(F.explode("items").alias("item"), "number").groupBy("item").agg(F.sum("number").alias("count"))


#: More than there are emoji, so no sequence is too long.
MAX_EMOJI = 2000


def frequent_itemsets(baskets_df: DataFrame, min_support: float = 0.001, max_len: int = 2) -> DataFrame:
    """Frequent sets of one or two emoji: items, length, count, support."""
    if max_len > 2:
        return frequent_itemsets_any_length(baskets_df, min_support, max_len)
    n = baskets_df.agg(F.count("*").cast(_DEC)).scalar()
    sets = baskets_df.groupBy("items").agg(F.count("*").alias("number"))
    singles = item_counts(sets).where(_min_count_ok("count", n, min_support))
    out = singles.select(F.array("item").alias("set"), "count")
    if max_len >= 2:
        # The frequent single emoji are at most the emoji vocabulary (1,386): computed once as
        # a scalar subquery, then each basket keeps only those before emitting pairs.
        frequent = singles.agg(F.collect_set("item")).scalar()
        kept = (
            sets.withColumn("__f", frequent)
            .select(F.array_sort(F.array_intersect("items", "__f")).alias("items"), "number")
            .where(F.size("items") >= 2)
        )
        pairs = (
            kept.select(
                F.explode(
                    F.flatten(
                        F.transform(
                            "items",
                            lambda a, i: F.transform(
                                F.slice("items", i + 2, F.size("items")), lambda b: F.array(a, b)
                            ),
                        )
                    )
                ).alias("set"),
                "number",
            )
            .groupBy("set")
            .agg(F.sum("number").alias("count"))
            .where(_min_count_ok("count", n, min_support))
        )
        out = out.unionByName(pairs)
    return out.select(
        T.itemset_label("set").alias("items"),
        F.size("set").cast("int").alias("length"),
        F.col("count").cast("long").alias("count"),
        (F.col("count").cast("double") / n.cast("double")).alias("support"),
    )


def frequent_itemsets_any_length(baskets_df: DataFrame, min_support: float = 0.001, max_len: int | None = None):
    """Frequent sets of any size (FP-Growth on the baskets), same columns as
    :func:`frequent_itemsets`."""
    from pyspark.ml.fpm import FPGrowth

    n_rows = baskets_df.count()
    if n_rows == 0:
        return baskets_df.sparkSession.createDataFrame([], "items string, length int, count bigint, support double")
    num, den = _as_fraction(min_support)
    min_count = max(1, -(-num * n_rows // den))  # ceil(min_support * N), exact
    # FP-Growth keeps counts >= ceil(minSupport * N); aim between min_count - 1 and min_count.
    fp_support = (min_count - 0.5) / n_rows
    model = FPGrowth(itemsCol="items", minSupport=fp_support, minConfidence=1.0).fit(baskets_df.select("items"))
    sets = model.freqItemsets
    if max_len is not None:
        sets = sets.where(F.size("items") <= max_len)
    return sets.select(
        T.itemset_label("items").alias("items"),
        F.size("items").cast("int").alias("length"),
        F.col("freq").cast("long").alias("count"),
        (F.col("freq") / F.lit(float(n_rows))).alias("support"),
    )


def frequent_sequences(emoji_texts: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Orders in which emoji are combined: sequences of two and more different emoji in at least ``min_support`` of the texts.

    The emoji of a text are ordered by where each first occurs, and others may stand between.  Returns ``sequence`` (joined with
    ``", "``), ``length``, ``count``, ``support`` and ``order_share``, the part that this order has among the texts with all of them.
    """
    from pyspark.ml.fpm import PrefixSpan

    empty = "sequence string, length int, count bigint, support double, order_share double"
    texts = emoji_texts.select(F.array_distinct("emoji_arr").alias("items")).checkpoint()
    n_rows = texts.count()
    if n_rows == 0:
        return emoji_texts.sparkSession.createDataFrame([], empty)
    num, den = _as_fraction(min_support)
    min_count = max(1, -(-num * n_rows // den))  # ceil(min_support * N), exact
    spans = PrefixSpan(minSupport=(min_count - 0.5) / n_rows, maxPatternLength=MAX_EMOJI, sequenceCol="steps")
    steps = texts.where(F.size("items") > 1).select(F.transform("items", lambda e: F.array(e)).alias("steps"))
    # The share is taken of all texts, so texts with a single emoji stay in as empty sequences.
    found = spans.findFrequentSequentialPatterns(steps.unionByName(texts.where(F.size("items") <= 1).select(F.array().cast("array<array<string>>").alias("steps"))))
    orders = found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("emojis"), "freq")
    sets = frequent_itemsets_any_length(texts, min_support).select("items", F.col("count").alias("in_any_order"))
    return orders.withColumn("items", T.itemset_label("emojis")).join(sets, "items").select(
        F.array_join("emojis", ", ").alias("sequence"),
        F.size("emojis").alias("length"),
        F.col("freq").alias("count"),
        (F.col("freq") / F.lit(float(n_rows))).alias("support"),
        (F.col("freq") / F.col("in_any_order")).alias("order_share"),
    )


def _metrics(df: DataFrame, n) -> DataFrame:
    """Rule metrics from counts a (antecedent), c (consequent), x (both) and N."""
    a, c, x = (F.col(k).cast("double") for k in ("a", "c", "x"))
    nd = n.cast("double")
    num = x * nd - a * c
    denom = F.greatest(x * (nd - a), a * (c - x))
    return df.select(
        "antecedents",
        "consequents",
        (a / nd).alias("antecedent_support"),
        (c / nd).alias("consequent_support"),
        (x / nd).alias("support"),
        (x / a).alias("confidence"),
        (x * nd / (a * c)).alias("lift"),
        (num / (nd * nd)).alias("leverage"),
        F.when(F.col("x") == F.col("a"), F.lit(float("inf"))).otherwise(a * (nd - c) / (nd * (a - x))).alias("conviction"),
        F.when(denom == 0, F.lit(0.0)).otherwise(num / denom).alias("zhangs_metric"),
    )


def _lift_ok(n, min_lift: float):
    num, den = _as_fraction(min_lift)
    return F.col("x").cast(_DEC) * n * den >= F.col("a").cast(_DEC) * F.col("c").cast(_DEC) * num


def association_rules(itemsets: DataFrame, n_texts=None, min_lift: float = 0.8) -> DataFrame:
    """Both directions of every frequent pair with the eight rule metrics, kept at lift >= 0.8.

    ``itemsets`` has columns items (label), length, count; ``n_texts`` is N, a number or a
    scalar column.
    """
    return association_rules_any_length(itemsets, n_texts, min_lift, max_len=2)


def association_rules_any_length(itemsets: DataFrame, n_texts=None, min_lift: float = 0.8, max_len=None):
    """For every frequent set S (size >= 2) and non-empty proper subset A: rule A -> S - A."""
    if n_texts is None:
        raise ValueError("n_texts (the number of emoji texts) is required")
    n = (n_texts if hasattr(n_texts, "cast") else F.lit(n_texts)).cast(_DEC)
    sets = itemsets.select(F.split("items", ", ").alias("set"), "count")
    big = sets.where(F.size("set") >= 2)
    if max_len is not None:
        big = big.where(F.size("set") <= max_len)
    # Enumerate subsets by bit mask inside each set's row.
    masks = big.select(
        "set",
        F.col("count").alias("x"),
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("set")).cast("int") - 2)).alias("mask"),
    )
    split = masks.select(
        "x",
        F.expr("filter(set, (e, i) -> ((mask >> i) & 1) = 1)").alias("ante"),
        F.expr("filter(set, (e, i) -> ((mask >> i) & 1) = 0)").alias("cons"),
    ).select(
        "x", T.itemset_label("ante").alias("antecedents"), T.itemset_label("cons").alias("consequents")
    )
    counts = itemsets.select(F.col("items").alias("__set"), F.col("count").alias("__cnt"))
    rules = (
        split.join(counts.withColumnRenamed("__set", "antecedents").withColumnRenamed("__cnt", "a"), "antecedents")
        .join(counts.withColumnRenamed("__set", "consequents").withColumnRenamed("__cnt", "c"), "consequents")
        .where(_lift_ok(n, min_lift))
    )
    return _metrics(rules, n)


def onehot_matrix(baskets_df: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """The basket matrix: text_id and one boolean column per emoji, in code point order.

    The vocabulary (at most the 1,386 emoji) is the only thing gathered on the driver; each
    column is looked up in the row's basket, so building the matrix needs no shuffle.  Emoji are looked up
    in the basket written as one string, several times faster than in the array.
    """
    if vocabulary is None:
        vocabulary = [
            r[0]
            for r in baskets_df.select(F.explode("items").alias("e")).distinct().orderBy("e").collect()
        ]
    joined = baskets_df.select("text_id", F.concat(F.lit(","), F.array_join("items", ","), F.lit(",")).alias("__items"))
    return joined.select("text_id", *[F.contains("__items", F.lit(f",{e},")).alias(e) for e in sorted(vocabulary)])
