"""Cleaning operators for the Product and Sales sheets.

Each function takes and returns DataFrames. "Blank" has two meanings that
the reports rely on and that are kept apart on purpose:

* *empty*: the text is null or exactly '' (a single space is a value);
* *blank*: the text strips to '' (Unicode white space removed).

Sheet order is carried by a unique `row_id`; "first" always means lowest
`row_id`, never the physical order of a partition.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.text import blank, null_to_empty, quoted, strip, texts_to_empty

log = logging.getLogger(__name__)

DESIGN_ATTRIBUTES = ("color", "category")


def fill_blanks(df: DataFrame) -> DataFrame:
    """Null text cells become ''; numeric and date columns keep their nulls."""
    return texts_to_empty(df)


# --------------------------------------------------------------------------
# Group consistency and donors
# --------------------------------------------------------------------------


def dependency_conflicts(
    df: DataFrame, key: str = "design_no", columns: Sequence[str] = DESIGN_ATTRIBUTES
) -> DataFrame:
    """Every (key, column) that carries two or more distinct non-empty values.

    Values are compared exactly (case, spaces and code points count); ' ' is
    a value. The distinct triples are found first, so a design with a huge
    number of rows costs one row per distinct value, not per row.
    """
    cells = df.select(
        null_to_empty(key).alias(key),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), null_to_empty(c).alias("value")) for c in columns])
        ).alias("cell"),
    ).select(key, "cell.column_name", "cell.value")
    distinct_values = cells.where(F.col("value") != "").distinct()
    return (
        distinct_values.groupBy(key, "column_name")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("value")).alias("value_list"))
        .where(F.col("n") > 1)
        .select(key, "column_name", "value_list")
    )


def first_complete_row(
    df: DataFrame,
    key: str = "design_no",
    columns: Sequence[str] = DESIGN_ATTRIBUTES,
    order_col: str = "row_id",
) -> DataFrame:
    """Per key, the lowest-`order_col` row whose listed columns are all non-empty."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & (null_to_empty(c) != "")
    donors = (
        df.where(complete)
        .groupBy(null_to_empty(key).alias(key))
        .agg(F.min(F.struct(F.col(order_col), *[F.col(c) for c in columns])).alias("d"))
    )
    return donors.select(key, F.col(f"d.{order_col}").alias("donor_row_id"), *[F.col(f"d.{c}").alias(c) for c in columns])


def size_from_sku(df: DataFrame, size_col: str = "size", sku_col: str = "sku_code") -> DataFrame:
    """A blank size becomes the text after the SKU's last '-' (the whole SKU without one)."""
    if size_col not in df.columns:
        return df
    from_sku = F.substring_index(null_to_empty(sku_col), "-", -1)
    return df.withColumn(size_col, F.when(blank(size_col), from_sku).otherwise(F.col(size_col)))


def design_fill_info(
    df: DataFrame, key: str = "design_no", columns: Sequence[str] = DESIGN_ATTRIBUTES, order_col: str = "row_id"
) -> DataFrame:
    """One row per design: its donor values and whether any listed column conflicts.

    Donor and conflict come out of a single aggregation, so filling needs one
    shuffle on the design and one join back.
    """
    complete = F.lit(True)
    for c in columns:
        complete = complete & (null_to_empty(c) != "")
    aggs = [F.min(F.when(complete, F.struct(F.col(order_col), *[null_to_empty(c).alias(c) for c in columns]))).alias("donor")]
    conflict = F.lit(False)
    for c in columns:
        conflict = conflict | (F.count_distinct(F.when(null_to_empty(c) != "", null_to_empty(c))) > 1)
    aggs.append(conflict.alias("conflict"))
    return df.groupBy(null_to_empty(key).alias(key)).agg(*aggs)


def fill_from_group(
    df: DataFrame,
    key: str = "design_no",
    columns: Sequence[str] = DESIGN_ATTRIBUTES,
    order_col: str = "row_id",
    on_conflict: str = "skip",
) -> DataFrame:
    """Fill blank attributes from the design's first complete row.

    Designs without a donor stay as they are. Designs with a conflict stay as
    they are with `on_conflict='skip'`; `on_conflict='raise'` fails the job
    before anything is written instead.
    """
    if on_conflict not in ("skip", "raise"):
        raise ValueError("on_conflict must be 'skip' or 'raise'")
    info = design_fill_info(df, key, columns, order_col).withColumnRenamed(key, "_fill_key")
    joined = df.join(info, null_to_empty(df[key]) == info["_fill_key"], "left")
    usable = F.col("donor").isNotNull() & ~F.coalesce(F.col("conflict"), F.lit(False))
    if on_conflict == "raise":
        usable = F.when(
            F.coalesce(F.col("conflict"), F.lit(False)),
            F.raise_error(F.concat(F.lit("conflicting attributes for design "), F.col("_fill_key"))),
        ).otherwise(usable)
    out = []
    for name in df.columns:
        if name in columns:
            out.append(
                F.when(blank(name) & usable, F.col(f"donor.{name}")).otherwise(F.col(name)).alias(name)
            )
        else:
            out.append(F.col(quoted(name)))
    return joined.select(*out)


# --------------------------------------------------------------------------
# SKU keys
# --------------------------------------------------------------------------


def flag_bad_keys(df: DataFrame, key: str = "sku_code", id_col: str = "row_id") -> DataFrame:
    """Rows whose key is exactly '' ('empty') or shared with another row ('repeated')."""
    k = null_to_empty(key)
    counts = df.groupBy(k.alias("_k")).agg(F.count("*").alias("copies")).where(
        (F.col("copies") > 1) | (F.col("_k") == "")
    )
    flagged = df.select(id_col, k.alias(key)).join(counts, F.col(key) == F.col("_k"), "inner")
    return flagged.select(
        id_col,
        key,
        F.when(F.col(key) == "", "empty").otherwise("repeated").alias("reason"),
        F.col("copies"),
    )


def designs_with_empty_sku(
    products: DataFrame, design_col: str = "design_no", sku_col: str = "sku_code", id_col: str = "row_id"
) -> DataFrame:
    return (
        products.where(null_to_empty(sku_col) == "")
        .groupBy(null_to_empty(design_col).alias(design_col))
        .agg(F.min(id_col).alias("first_empty_row_id"))
    )


_REGEX_META = r"[\\^$.|?*+()\[\]{}]"


def _substrings_of_lengths(s: Column, lengths: Column) -> Column:
    """The distinct substrings of `s` that have one of the given lengths (1 or more)."""
    fitting = F.filter(lengths, lambda n: n <= F.length(s))
    return F.array_distinct(F.flatten(F.transform(
        fitting, lambda n: F.transform(F.sequence(F.lit(1), F.length(s) - n + 1), lambda i: F.substring(s, i, n)))))


def recover_sku(
    products: DataFrame,
    sales: DataFrame,
    design_col: str = "design_no",
    sku_col: str = "sku_code",
    sold_col: str = "sku",
    id_col: str = "row_id",
    match: str = "literal",
) -> DataFrame:
    """For each design with an empty SKU: how many distinct sold SKUs contain it.

    `match='literal'` tests a case-sensitive substring. The substring test is
    an equi-join: every distinct sold SKU is expanded into its substrings of
    the lengths that occur among such designs, which are then joined on
    equality, so no pair of (design, SKU) is ever compared one by one. The
    empty design is part of every SKU, so the SKUs are counted for it once.

    `match='regex'` reads the design number as a Java regular expression.
    Designs without metacharacters still take the equi-join; the rest are
    tested with `rlike` against the distinct sold SKUs, and a design that is
    not a valid expression gets null counts.
    """
    if match not in ("literal", "regex"):
        raise ValueError("match must be 'literal' or 'regex'")
    designs = designs_with_empty_sku(products, design_col, sku_col, id_col)
    sold = sales.select(null_to_empty(sold_col).alias("sold_sku")).distinct()

    if match == "literal":
        literal = designs
    else:
        is_regex = F.col(design_col).rlike(_REGEX_META)
        literal = designs.where(~is_regex)
        regex = designs.where(is_regex)

    literal = literal.where(F.col(design_col) != "")
    lengths = literal.select(F.collect_set(F.length(design_col))).scalar()
    pieces = sold.withColumn("_lengths", lengths).select(
        "sold_sku", F.explode(_substrings_of_lengths(F.col("sold_sku"), F.col("_lengths"))).alias("piece")
    )
    hits = pieces.join(literal.select(F.col(design_col).alias("piece")), "piece").select(
        F.col("piece").alias(design_col), "sold_sku"
    )
    if match == "regex":
        valid = regex.where(F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col(design_col)).isNotNull())
        regex_hits = valid.select(F.col(design_col).alias("_pattern")).join(
            sold, F.regexp_like(F.col("sold_sku"), F.col("_pattern"))
        ).select(F.col("_pattern").alias(design_col), "sold_sku")
        hits = hits.unionByName(regex_hits)
        valid_flag = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col(design_col)).isNotNull()
    else:
        valid_flag = F.lit(True)

    figures = [F.count("*").alias("n"), F.min("sold_sku").alias("only")]
    counted = hits.groupBy(design_col).agg(*figures).unionByName(
        sold.agg(*figures).select(F.lit("").alias(design_col), "n", "only")
    )
    out = designs.join(counted, design_col, "left")
    n = F.when(valid_flag, F.coalesce(F.col("n"), F.lit(0))).cast("long")
    return out.select(
        design_col,
        "first_empty_row_id",
        n.alias("n_matches"),
        F.when(valid_flag & (F.col("n") == 1), F.col("only")).alias("match"),
    )


def _rebuilt_sku(design_col: str, parts: Sequence[str]) -> Column:
    return F.concat_ws("-", *[null_to_empty(c) for c in (design_col, *parts)])


def repair_sku_codes(
    products: DataFrame,
    sales: DataFrame,
    cascade: bool = True,
    design_col: str = "design_no",
    sku_col: str = "sku_code",
    parts: Sequence[str] = ("category", "color", "size"),
    id_col: str = "row_id",
    match: str = "literal",
    recovered: DataFrame | None = None,
) -> DataFrame:
    """Repair empty and repeated SKU codes; other columns pass through.

    Recovery takes the single distinct sold SKU that contains the design
    number. Rebuilding joins design, category, colour and size with '-'.

    With `cascade=True` the repair is table-wide, as when designs are walked
    in sheet order and the first failing design rebuilds every remaining
    empty and repeated code at once: let k be the first empty
    row of the first design whose match count is not exactly one. Without
    such a design every empty code is recovered and repeated codes stay.
    Otherwise an empty code is recovered only when its design comes before
    k and the recovered value is not itself a repeated code; all other empty
    codes and all repeated codes are rebuilt.

    With `cascade=False` each design stands alone: an empty code is
    recovered when it has exactly one match, else rebuilt, and repeated
    non-empty codes are always rebuilt.
    """
    if recovered is None:
        recovered = recover_sku(products, sales, design_col, sku_col, "sku", id_col, match)
    code = null_to_empty(sku_col)
    repeated = products.groupBy(code.alias("_dup")).agg(F.count("*").alias("_copies")).where(F.col("_copies") > 1)

    rec = recovered.select(
        F.col(design_col).alias("_design"),
        F.col("first_empty_row_id").alias("_pos"),
        F.col("n_matches").alias("_n"),
        F.col("match").alias("_match"),
    )
    rec = rec.join(repeated.select(F.col("_dup").alias("_match"), F.lit(True).alias("_match_dup")), "_match", "left")

    p = products.withColumn("_code", code).withColumn("_design_key", null_to_empty(design_col))
    p = p.join(repeated.select(F.col("_dup").alias("_code"), F.lit(True).alias("_is_dup")), "_code", "left")
    p = p.join(rec, p["_design_key"] == rec["_design"], "left")

    is_empty = F.col("_code") == ""
    is_dup = F.coalesce(F.col("_is_dup"), F.lit(False))
    single = F.coalesce(F.col("_n") == 1, F.lit(False))
    rebuilt = _rebuilt_sku(design_col, parts)

    if cascade:
        k = rec.where(F.coalesce(F.col("_n"), F.lit(-1)) != 1).select(F.min("_pos")).scalar()
        no_k = k.isNull()
        recover = is_empty & (
            no_k | ((F.col("_pos") < k) & ~F.coalesce(F.col("_match_dup"), F.lit(False)) & single)
        )
        rebuild = ~no_k & ((is_empty & ~recover) | is_dup)
        new_code = F.when(recover, F.col("_match")).when(rebuild, rebuilt).otherwise(F.col(sku_col))
    else:
        new_code = (
            F.when(is_empty & single, F.col("_match"))
            .when(is_empty | is_dup, rebuilt)
            .otherwise(F.col(sku_col))
        )
    return p.select(*[new_code.alias(c) if c == sku_col else F.col(quoted(c)) for c in products.columns])


def normalize_products(
    df: DataFrame,
    domain: DataFrame | Sequence[str] | None = None,
    sku_col: str = "sku_code",
    size_col: str = "size",
    fallback: str = "FREE",
) -> DataFrame:
    """Strip and upper-case SKU code and size; a size outside the domain becomes 'FREE'.

    The domain defaults to the distinct raw sizes of `df` itself (so 'xxl'
    survives as 'XXL' only when 'XXL' occurs raw). Pass a list or a one-column
    DataFrame to use another domain.
    """
    normalized = F.upper(strip(null_to_empty(size_col)))
    if domain is None:
        domain_df = df.select(null_to_empty(size_col).alias("_valid")).distinct()
    elif isinstance(domain, DataFrame):
        domain_df = domain.select(F.col(domain.columns[0]).alias("_valid")).distinct()
    else:
        domain_df = None
    out = df.withColumn(sku_col, F.upper(strip(null_to_empty(sku_col)))).withColumn("_norm_size", normalized)
    if domain_df is None:
        valid = F.col("_norm_size").isin(list(domain))
        out = out.withColumn("_in", valid)
    else:
        out = out.join(
            domain_df.select(F.col("_valid").alias("_norm_size"), F.lit(True).alias("_in")), "_norm_size", "left"
        )
    fixed = F.when(F.coalesce(F.col("_in"), F.lit(False)), F.col("_norm_size")).otherwise(F.lit(fallback))
    return out.select(*[fixed.alias(c) if c == size_col else F.col(quoted(c)) for c in df.columns])


# --------------------------------------------------------------------------
# Sales
# --------------------------------------------------------------------------


def single_value_stats(df: DataFrame, col: str = "currency") -> DataFrame:
    """One row: how many distinct raw non-blank values `col` has, and the smallest."""
    value = F.when(~blank(col), F.col(col))
    return df.agg(F.count_distinct(value).alias("distinct_values"), F.min(value).alias("value"))


def fill_single_value(df: DataFrame, col: str = "currency") -> DataFrame:
    """Fill blank cells of `col` when exactly one distinct non-blank raw value exists.

    Values are compared unstripped, so 'VND' and 'VND ' are two values and
    nothing is filled. The decision is a scalar subquery, so the whole fill
    is still one lazy plan.
    """
    stats = single_value_stats(df, col).select(F.struct("distinct_values", "value")).scalar()
    fill = F.when(blank(col) & (stats["distinct_values"] == 1), stats["value"]).otherwise(F.col(col))
    return df.withColumn(col, fill)


def warn_on_several_values(stats_row, col: str = "currency") -> None:
    if stats_row is not None and stats_row["distinct_values"] > 1:
        log.warning("%s has %d distinct non-blank values; blanks were left unfilled", col, stats_row["distinct_values"])


def latest_per_key(
    df: DataFrame, key: str = "order_id", order_col: str = "date", tie_col: str = "row_id"
) -> DataFrame:
    """Keep the latest row per key (null dates last, ties to the lowest `tie_col`).

    A null key counts as ''. The top-1 filter runs as a window group limit,
    which Spark applies before and after the shuffle, so a key holding a
    large share of the rows never lands whole in one task.
    """
    keyed = df.withColumn(key, null_to_empty(key))
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last(), F.col(tie_col).asc())
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, key: str = "customer_id", order_col: str = "row_id") -> DataFrame:
    """The first row of each non-null key in sheet order."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def split_address(df: DataFrame, col: str = "address") -> DataFrame:
    """Add country (last piece), state (second last, null if absent) and city (the rest)."""
    pieces = F.split(null_to_empty(col), ",", -1)
    n = F.size(pieces)
    country = strip(F.element_at(pieces, -1))
    state = F.when(n >= 2, strip(F.element_at(pieces, -2)))
    city = F.when(n > 2, strip(F.array_join(F.slice(pieces, 1, n - 2), ","))).otherwise(F.lit(""))
    return df.withColumn("country", country).withColumn("state", state).withColumn("city", city)
