"""Preparation: clean the raw tables and build the model input table.

The model input is shuttles joined to their reviews (the shuttle's own id
dropped), joined to the owning company's listings, with every incomplete row
removed. The filter covers all columns, not only model features. A joined row is
complete when its parts are, so each table is filtered before any join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast import config
from farecast.functions.text import is_number, money_digits, null_missing_tokens, percentage_digits
from farecast.operators.clean import drop_incomplete, preprocess_companies, preprocess_shuttles
from farecast.operators.joins import inner_join
from farecast.operators.validate import MissingColumnError, check_input_columns, require_columns
from farecast.sources.parquet import read_complete_parquet, write_parquet

log = logging.getLogger(__name__)

FORBIDDEN_COLUMNS = {"reviews": ("id",)}


def check_raw_columns(companies: DataFrame, shuttles: DataFrame, reviews: DataFrame) -> None:
    """Stop before any work when a raw table lacks a column the jobs name."""
    check_input_columns(
        {"companies": companies, "shuttles": shuttles, "reviews": reviews},
        config.REQUIRED_COLUMNS,
        FORBIDDEN_COLUMNS,
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with missing-value tokens in text columns as null."""
    return null_missing_tokens(reviews)


def join_reviews(shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review attached to the cleaned shuttle it rates; both key columns kept."""
    return inner_join(shuttles, clean_reviews(reviews), "id", "shuttle_id")


def rated_shuttles(shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`join_reviews` without the shuttle's own id."""
    require_columns(shuttles, ["id"], "shuttles")
    return join_reviews(shuttles, reviews).drop("id")


def join_companies(rated: DataFrame, companies: DataFrame) -> DataFrame:
    """Rated shuttle rows joined to every listing of their owning company."""
    return inner_join(rated, companies, "company_id", "id")


def rated_shuttles_with_companies(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`rated_shuttles` joined to every listing of their owning company, incomplete rows included.

    Shuttles get their companies first: the reviews, by far the largest table, are then shuffled
    once and without the columns of the others.
    """
    order = [c for c in (*shuttles.columns, *reviews.columns) if c != "id"]
    owned = join_companies(shuttles.withColumnRenamed("id", "_shuttle_key"), companies)
    rated = rated_shuttles(owned.withColumnsRenamed({"id": "_company_key", "_shuttle_key": "id"}), reviews)
    return rated.withColumnRenamed("_company_key", "id").select(*[F.col(f"`{c}`") for c in (*order, *companies.columns)])


def model_input_table(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame) -> DataFrame:
    """The price-model training table from cleaned shuttles, cleaned companies and raw reviews.

    The two small tables are joined first, so the reviews, which may be a stream, are
    scanned and shuffled once. Columns: shuttle columns without the id, review columns,
    company columns.
    """
    require_columns(shuttles, ["id"], "shuttles")
    order = [*(c for c in shuttles.columns if c != "id"), *reviews.columns, *companies.columns]
    keyed = drop_incomplete(shuttles).withColumnRenamed("id", "_shuttle_key")
    owned = inner_join(keyed, drop_incomplete(companies), "company_id", "id")
    rated = inner_join(owned, drop_incomplete(clean_reviews(reviews)), "_shuttle_key", "shuttle_id")
    return rated.select(*[F.col(f"`{c}`") for c in order])


def _complete(df: DataFrame):
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def prepare_row_counts(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows surviving each preparation stage: (stage, n), repeats counted.

    Reviews and companies are first reduced to their total and complete rows per key, so
    the joins only multiply counts and no review row is shuffled.
    """
    one = F.lit(1)
    per_company = companies.groupBy(F.col("id").alias("_cid")).agg(
        F.count(one).alias("_listings"), F.count(F.when(_complete(companies), 1)).alias("_complete_listings")
    )
    cleaned = clean_reviews(reviews)
    per_shuttle = cleaned.groupBy(F.col("shuttle_id").alias("_sid")).agg(
        F.count(one).alias("_reviews"), F.count(F.when(_complete(cleaned), 1)).alias("_complete_reviews")
    )
    whole = shuttles.select("id", "company_id", _complete(shuttles).alias("_whole"))
    counted = whole.join(per_shuttle, F.col("id") == F.col("_sid")).join(per_company, F.col("company_id") == F.col("_cid"), "left")
    totals = counted.agg(
        F.coalesce(F.sum("_reviews"), F.lit(0)).alias("rated_shuttles"),
        F.coalesce(F.sum(F.col("_reviews") * F.col("_listings")), F.lit(0)).alias("joined"),
        F.coalesce(F.sum(F.when(F.col("_whole"), F.col("_complete_reviews") * F.col("_complete_listings"))), F.lit(0)).alias("model_input"),
    )
    stages = F.explode(
        F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("n")) for name in totals.columns])
    )
    parts = [
        table.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("stage"), "n")
        for name, table in (("companies", companies), ("shuttles", shuttles), ("reviews", reviews))
    ]
    parts.append(totals.select(stages.alias("s")).select("s.stage", "s.n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rows_lost_by_column(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame, used: Sequence[str]) -> DataFrame:
    """For each column of the joined tables: rows that lack a value in it, and rows that lack only that one.

    Rows are reduced to their keys and a number with a bit for each missing column. Equal ones are
    counted before each join, so the joins only multiply counts and no table is joined row by row.
    """
    columns = join_companies(rated_shuttles(shuttles, reviews), companies).columns
    keys = {"company_id", "shuttle_id", "id"}  # matched, so never null

    def patterns(df: DataFrame, kept: Sequence[str], first: int, name: str) -> DataFrame:
        """Rows of each pattern of missing columns, of which the first is the joined tables' column ``first``."""
        own = [c for c in df.columns if c != "id" or "company_id" not in kept]
        bits = [F.when(F.col(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(0).cast("bigint") for i, c in enumerate(own, first) if c not in keys]
        return df.groupBy(*kept, sum(bits, F.lit(0).cast("bigint")).alias(f"_{name}")).agg(F.count(F.lit(1)).alias(f"_{name}_rows"))

    reviewed = len(shuttles.columns) - 1
    rated = rated_shuttles(patterns(shuttles, ["id", "company_id"], 0, "shuttle"), patterns(clean_reviews(reviews), ["shuttle_id"], reviewed, "review"))
    rated = rated.groupBy("company_id", (F.col("_shuttle") + F.col("_review")).alias("_rated")).agg(F.sum(F.col("_shuttle_rows") * F.col("_review_rows")).alias("_rated_rows"))
    joined = join_companies(rated, patterns(companies, ["id"], reviewed + len(reviews.columns), "company"))
    found = joined.select((F.col("_rated") + F.col("_company")).alias("_missing"), (F.col("_rated_rows") * F.col("_company_rows")).alias("_rows")).groupBy("_missing").agg(F.sum("_rows").alias("_rows"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    missing = F.col("_missing")
    counts = found.agg(*[F.struct(total(missing.bitwiseAND(1 << i) != 0).alias("n"), total(missing == 1 << i).alias("only")).alias(f"_{i}") for i in range(len(columns))])
    lost = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(c in used).alias("used_by_model"), F.col(f"_{i}.n").alias("n_missing"), F.col(f"_{i}.only").alias("n_only_missing")) for i, c in enumerate(columns)]))
    return counts.select(lost.alias("r")).select("r.*")


def unlisted_references(shuttles: DataFrame, companies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Companies and shuttles that other tables name but nobody delivered, with the reviews that each costs the model.

    One row per missing id: table_name (where it's missing), id, n_shuttles (that name the
    company; 0 for a shuttle) and n_reviews. Reviews are counted per shuttle before any join.
    """
    per_shuttle = reviews.where("shuttle_id is not null").groupBy(F.col("shuttle_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_reviews"))
    lost = per_shuttle.join(shuttles, F.col("_sid") == shuttles["id"], "left_anti")
    homeless = shuttles.where("company_id is not null").select("id", "company_id").join(companies.select(F.col("id").alias("_cid")), F.col("company_id") == F.col("_cid"), "left_anti")
    owners = homeless.join(per_shuttle, F.col("id") == F.col("_sid"), "left").groupBy("company_id").agg(F.count(F.lit(1)).alias("n_shuttles"), F.coalesce(F.sum("_reviews"), F.lit(0)).alias("n_reviews"))
    return owners.select(F.lit("companies").alias("table_name"), F.col("company_id").alias("id"), "n_shuttles", "n_reviews").union(
        lost.select(F.lit("shuttles"), "_sid", F.lit(0).cast("bigint"), "_reviews")
    )


def check_names(table: str, columns: Sequence[str]) -> None:
    """Stop, naming the column, if a raw table's own column names lack a required one or hold a forbidden one."""
    for name in config.REQUIRED_COLUMNS[table]:
        if name not in columns:
            raise MissingColumnError(f"{table} has no column '{name}'; it has {sorted(columns)}")
    for name in FORBIDDEN_COLUMNS.get(table, ()):
        if name in columns:
            raise ValueError(f"{table} must not have a column '{name}': it would clash in the joins")


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table stored as Parquet with its declared types; missing tokens become null.

    The files' own column names are checked first: a declared schema would turn an absent
    column into nulls and hide one that must not be there.
    """
    columns = spark.read.parquet(path).columns
    check_names(table, columns)
    schema = T.StructType([f for f in config.RAW_SCHEMAS[table].fields if f.name in columns])
    return null_missing_tokens(spark.read.schema(schema).parquet(path))


def unreadable(companies: DataFrame, shuttles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The companies whose rating, and the shuttles whose price, is neither missing nor a number."""
    rating, price = percentage_digits("company_rating"), money_digits("price")
    return companies.where(~is_number(rating)), shuttles.where(~is_number(price))


def readable(companies: DataFrame, shuttles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The companies and shuttles that :func:`unreadable` leaves."""
    rating, price = percentage_digits("company_rating"), money_digits("price")
    return companies.where(F.coalesce(is_number(rating), F.lit(True))), shuttles.where(F.coalesce(is_number(price), F.lit(True)))


def set_aside(companies: DataFrame, shuttles: DataFrame, path: str) -> DataFrame:
    """Store the rows whose rating or price can't be read, for repair, and return them.

    One row each, repeats kept: table_name, id, column_name, raw_text (the text as
    delivered) and raw_row, the whole row as JSON. Rows set aside earlier are replaced.
    """
    parts = []
    for name, column, rows in zip(("companies", "shuttles"), ("company_rating", "price"), unreadable(companies, shuttles)):
        whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]))
        parts.append(rows.select(F.lit(name).alias("table_name"), "id", F.lit(column).alias("column_name"), F.col(column).alias("raw_text"), whole.alias("raw_row")))
    write_parquet(parts[0].unionByName(parts[1]), path)
    return read_complete_parquet(companies.sparkSession, path)


def prepare(
    companies: DataFrame,
    shuttles: DataFrame,
    reviews: DataFrame,
    out_dir: str,
    quarantine: bool = False,
) -> dict[str, str]:
    """Write cleaned companies, cleaned shuttles and the model input under ``out_dir``.

    Each output replaces an earlier one. The model input is built from the
    stored cleaned tables, which cuts the lineage between the stages.
    A rating or price that can't be read stops the job; with ``quarantine``, its row is
    set aside in a table of that name instead, and the others are prepared.
    Returns the output paths.
    """
    spark = companies.sparkSession
    check_raw_columns(companies, shuttles, reviews)
    paths = {
        "companies": f"{out_dir.rstrip('/')}/companies",
        "shuttles": f"{out_dir.rstrip('/')}/shuttles",
        "model_input": f"{out_dir.rstrip('/')}/model_input",
    }
    if quarantine:
        paths["quarantine"] = f"{out_dir.rstrip('/')}/quarantine"
        aside = set_aside(companies, shuttles, paths["quarantine"]).groupBy("table_name").count().collect()
        log.info("rows set aside: %s", {row["table_name"]: row["count"] for row in aside})
        companies, shuttles = readable(companies, shuttles)
    write_parquet(preprocess_companies(companies), paths["companies"])
    write_parquet(preprocess_shuttles(shuttles), paths["shuttles"])
    stored_companies = read_complete_parquet(spark, paths["companies"])
    stored_shuttles = read_complete_parquet(spark, paths["shuttles"])
    write_parquet(model_input_table(stored_shuttles, stored_companies, reviews), paths["model_input"])
    return paths
