"""Service catalog: natural display order, catalog built from tickets, intake checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import natural_key, natural_sorted

DEFAULT_SUBCATEGORY = "Default Subcategory"


def natural_order(col: str):
    """Window order for natural sorting of a column, ties by plain text."""
    return [natural_key(F.col(col)).asc(), F.col(col).asc()]


def natural_category_order(cases: DataFrame) -> DataFrame:
    """Every distinct category in natural display order, with its 1-based position."""
    cats = cases.select("category").distinct()
    return cats.withColumn("position", F.row_number().over(Window.orderBy(*natural_order("category"))))


def build_catalog(cases: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Categories with their subcategories (natural order) and locations (code-point order).

    ``Unknown`` is dropped everywhere; a category without any known
    subcategory lists ``Default Subcategory``.  Subcategory lists are
    collected per category after de-duplication, so they are bounded by the
    category's vocabulary.
    """
    unknown = F.lit(cfg.unknown)
    cats = (
        cases.filter(F.col("category") != unknown)
        .groupBy("category")
        .agg(F.collect_set(F.when(F.col("subcategory") != unknown, F.col("subcategory"))).alias("_subs"))
        .select(
            F.lit("category").alias("kind"),
            F.col("category").alias("name"),
            F.when(F.size("_subs") == 0, F.array(F.lit(DEFAULT_SUBCATEGORY)))
            .otherwise(natural_sorted(F.col("_subs"))).alias("subcategories"),
        )
        .withColumn("position", F.row_number().over(Window.orderBy(*natural_order("name"))))
    )
    locs = (
        cases.filter(F.col("location") != unknown).select(F.col("location").alias("name")).distinct()
        .select(F.lit("location").alias("kind"), "name", F.lit(None).cast("array<string>").alias("subcategories"))
        .withColumn("position", F.row_number().over(Window.orderBy("name")))
    )
    cols = ["kind", "name", F.col("position").cast("int").alias("position"), "subcategories"]
    return cats.select(*cols).unionByName(locs.select(*cols))


def read_catalog(catalog: DataFrame) -> DataFrame:
    """The maintained catalog for display: categories in natural order, locations by entry id."""
    by_kind = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "category", natural_key(F.col("name"))).asc(),
        F.when(F.col("kind") == "category", F.col("name")).asc(),
        F.col("entry_id").asc(),
    )
    return catalog.select(
        "entry_id", "kind", "name",
        F.row_number().over(by_kind).cast("int").alias("position"),
        natural_sorted(F.col("subcategories")).alias("subcategories"),
    )


def intake_catalog_check(intake: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether each request's category, subcategory and location are in the catalog (exact text)."""
    requests = intake.dropDuplicates(["request_id"])
    cats = (catalog.filter(F.col("kind") == "category")
            .groupBy(F.col("name").alias("category"))
            .agg(F.flatten(F.collect_list(F.coalesce("subcategories", F.array().cast("array<string>"))))
                 .alias("_subs")))
    locs = (catalog.filter(F.col("kind") == "location").select(F.col("name").alias("location")).distinct()
            .withColumn("_loc", F.lit(True)))
    joined = (requests.select("request_id", "category", "subcategory", "location")
              .join(cats.withColumn("_cat", F.lit(True)), "category", "left")
              .join(locs, "location", "left"))
    cat_known = F.col("_cat").isNotNull()
    return joined.select(
        "request_id",
        F.when(F.col("category").isNotNull(), cat_known).alias("category_known"),
        F.when(F.col("category").isNotNull() & F.col("subcategory").isNotNull(),
               cat_known & F.coalesce(F.array_contains("_subs", F.col("subcategory")), F.lit(False)))
        .alias("subcategory_known"),
        F.when(F.col("location").isNotNull(), F.col("_loc").isNotNull()).alias("location_known"),
    )


def catalog_document(catalog: DataFrame) -> DataFrame:
    """The display catalog as one record: ordered categories, category to subcategories, ordered locations.

    Input is :func:`build_catalog` output.  The record is bounded by the
    category and location vocabularies; write it with
    ``write_table(df, path, fmt="json")``.
    """
    is_cat = F.col("kind") == "category"
    is_loc = F.col("kind") == "location"

    def ordered(cond):
        entries = F.array_sort(F.collect_list(F.when(cond, F.struct("position", "name"))))
        return F.transform(entries, lambda s: s["name"])

    return catalog.agg(
        ordered(is_cat).alias("categories"),
        F.map_from_entries(F.collect_list(F.when(is_cat, F.struct("name", "subcategories")))).alias("cat_subcat_map"),
        ordered(is_loc).alias("locations"),
    )


def merged_catalog(catalog: DataFrame) -> DataFrame:
    """The maintained catalog with one row per name, subcategories of repeated entries merged, in display order.

    Has the columns of :func:`build_catalog`.  Names keep their exact text.
    """
    is_category = F.col("kind") == "category"
    merged = (catalog.select("kind", "name", F.explode_outer("subcategories").alias("sub"))
              .groupBy("kind", "name").agg(F.collect_set("sub").alias("subs")))
    order = Window.partitionBy("kind").orderBy(F.when(is_category, natural_key(F.col("name"))).asc(), F.col("name").asc())
    subs = F.when(F.size("subs") == 0, F.array(F.lit(DEFAULT_SUBCATEGORY))).otherwise(natural_sorted(F.col("subs")))
    return merged.select("kind", "name", F.row_number().over(order).alias("position"), F.when(is_category, subs).alias("subcategories"))


def catalog_entries(document: DataFrame) -> DataFrame:
    """The entries of a catalog document, one row each: the inverse of :func:`catalog_document`."""
    categories = document.select("cat_subcat_map", F.posexplode("categories").alias("at", "name")).select(
        F.lit("category").alias("kind"), "name", (F.col("at") + 1).alias("position"), F.col("cat_subcat_map")[F.col("name")].alias("subcategories"))
    locations = document.select(F.posexplode("locations").alias("at", "name")).select(
        F.lit("location").alias("kind"), "name", (F.col("at") + 1).alias("position"), F.lit(None).cast("array<string>").alias("subcategories"))
    return categories.unionByName(locations)
