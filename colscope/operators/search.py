"""Catalog search: nearest column and dataset records for every search request.

Requests and catalog records carry vectors; only usable vectors (64 values,
not all zero) take part.  Hits come from ``functions.vectors.exact_neighbours``
(blocked exact cosine search); summaries per request are grouped aggregates
over the hits, which are at most ``k`` per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.extract import decode_questions
from colscope.functions.vectors import bucket_counts, exact_neighbours, hashed_embedding, tokens, usable

COLUMN_K, COLUMN_THRESHOLD = 8, 0.6
DATASET_K, DATASET_THRESHOLD = 5, 0.5
# Records that a task compares with a slice of the requests.  Every request goes to each such block and
# leaves it with up to k hits, so larger blocks send less; texts have four times as many values as vectors.
VECTOR_BLOCK, TEXT_BLOCK = 100_000, 40_000

NO_PATTERNS = "No existing patterns found - establish new metadata standards for this data type"
NAMING = "Use similar business naming patterns: "
TYPES = "Consider these semantic types for similar data: "
STYLE = "Maintain description style consistent with existing metadata (avg {} words)"
STRONG = "Strong existing patterns found - prioritize consistency with established metadata"
LIMITED = "Limited existing patterns - balance consistency with optimal metadata for this specific data"


def _vectors(df: DataFrame, key: str) -> DataFrame:
    return df.where(usable(F.col("embedding"))).select(key, F.col("embedding").alias("vec"))


def similar_columns(requests: DataFrame, column_records: DataFrame, k: int = COLUMN_K, threshold: float = COLUMN_THRESHOLD) -> DataFrame:
    """Up to ``k`` column records per request with cosine similarity above ``threshold``."""
    hits = exact_neighbours(_vectors(requests, "query_id"), _vectors(column_records, "object_id"), k, threshold, max_records_per_block=VECTOR_BLOCK)
    fields = column_records.select("object_id", "column_name", "parent_table", "business_name", "semantic_type", "description")
    return hits.join(fields, "object_id").select(
        "query_id",
        F.col("rank").cast("int").alias("rank"),
        "object_id",
        "column_name",
        "parent_table",
        "business_name",
        "semantic_type",
        "description",
        F.round("similarity", 3).alias("similarity"),
    )


def similar_datasets(requests: DataFrame, dataset_records: DataFrame, k: int = DATASET_K, threshold: float = DATASET_THRESHOLD) -> DataFrame:
    """Up to ``k`` dataset records per request above ``threshold``, with questions decoded."""
    hits = exact_neighbours(_vectors(requests, "query_id"), _vectors(dataset_records, "object_id"), k, threshold, max_records_per_block=VECTOR_BLOCK)
    fields = dataset_records.select("object_id", "table_name", "athena_table_name", "description", "answerable_questions")
    return hits.join(fields, "object_id").select(
        "query_id",
        F.col("rank").cast("int").alias("rank"),
        "object_id",
        "table_name",
        "athena_table_name",
        "description",
        decode_questions(F.col("answerable_questions")).alias("questions"),
        F.round("similarity", 3).alias("similarity"),
    )


def searches_columns(search_type: Column) -> Column:
    return F.coalesce(search_type != "dataset_context", F.lit(True))


def searches_datasets(search_type: Column) -> Column:
    return F.coalesce(search_type != "column_similarity", F.lit(True))


def hits_asked_for(requests: DataFrame, column_records: DataFrame, dataset_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Column and dataset hits, each only for the requests whose search type asks for that kind."""
    asked = F.col("search_type")
    return (
        similar_columns(requests.where(searches_columns(asked)), column_records),
        similar_datasets(requests.where(searches_datasets(asked)), dataset_records),
    )


def catalog_status(dataset_records: DataFrame, column_records: DataFrame) -> DataFrame:
    """Whether each catalog holds data and usable vectors, and whether searches are a cold start."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(usable(F.col("embedding")), 1)).alias("usable_vectors"),
        ).select(F.lit(name).alias("catalog"), F.col("records").cast("long"), F.col("usable_vectors").cast("long"))

    both = one(dataset_records, "DatasetMetadata").unionByName(one(column_records, "Column"))
    # Two rows: the window over all of them is a two-row task.
    cold = F.max(F.col("records")).over(Window.partitionBy(F.lit(0))) == 0
    return both.select(
        "catalog", "records", "usable_vectors", (F.col("records") > 0).alias("has_data"), cold.alias("cold_start")
    )


def pattern_search(
    requests: DataFrame,
    column_records: DataFrame,
    dataset_records: DataFrame,
    column_hits: DataFrame | None = None,
    dataset_hits: DataFrame | None = None,
) -> DataFrame:
    """Per request: the kinds searched, hit counts and status."""
    if column_hits is None or dataset_hits is None:
        columns, datasets = hits_asked_for(requests, column_records, dataset_records)
        column_hits = columns if column_hits is None else column_hits
        dataset_hits = datasets if dataset_hits is None else dataset_hits
    c = column_hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("c"))
    d = dataset_hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("d"))
    # Cold start is one fact about the catalogs: does any record have a usable vector?
    cold = not (
        column_records.where(usable(F.col("embedding"))).limit(1).count()
        or dataset_records.where(usable(F.col("embedding"))).limit(1).count()
    )
    st = F.col("search_type")
    ok = usable(F.col("embedding"))
    col_hits = F.when(ok & searches_columns(st), F.coalesce(F.col("c"), F.lit(0))).otherwise(0)
    ds_hits = F.when(ok & searches_datasets(st), F.coalesce(F.col("d"), F.lit(0))).otherwise(0)
    status = F.when(F.lit(cold), "cold_start").when(~ok, "search_error").otherwise("patterns_found")
    return (
        requests.select("query_id", "search_type", "embedding")
        .join(c, "query_id", "left")
        .join(d, "query_id", "left")
        .select(
            "query_id",
            "search_type",
            status.alias("status"),
            col_hits.cast("int").alias("column_hits"),
            ds_hits.cast("int").alias("dataset_hits"),
            (col_hits + ds_hits).cast("int").alias("pattern_count"),
        )
    )


def tables_for_requests(column_hits: DataFrame, dataset_hits: DataFrame, column_records: DataFrame) -> DataFrame:
    """The tables to query for each request, best first, with the columns that matched and all on offer.

    Hits are those of ``similar_columns`` and ``similar_datasets``.  A table is as similar as its best hit;
    ties go to the smaller name.
    """
    none = F.lit(None)
    columns = column_hits.select(
        "query_id", F.col("parent_table").alias("table_name"), "similarity",
        F.struct("rank", "column_name").alias("column"), none.cast("struct<rank:int,description:string>").alias("dataset"),
    )
    datasets = dataset_hits.select(
        "query_id", F.col("athena_table_name").alias("table_name"), "similarity",
        none.cast("struct<rank:int,column_name:string>").alias("column"), F.struct("rank", "description").alias("dataset"),
    )
    tables = columns.unionByName(datasets).groupBy("query_id", "table_name").agg(
        F.max("similarity").alias("similarity"),
        F.array_distinct(F.transform(F.sort_array(F.collect_list("column")), lambda c: c["column_name"])).alias("matched_columns"),
        F.min("dataset")["description"].alias("description"),
    )
    offered = column_records.groupBy(F.col("parent_table").alias("table_name")).agg(F.array_sort(F.collect_set("column_name")).alias("all_columns"))
    order = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), "table_name")
    return tables.withColumn("rank", F.row_number().over(order)).join(offered, "table_name", "left").select(
        "query_id", "rank", "table_name", "similarity", "matched_columns",
        F.coalesce("all_columns", F.array().cast("array<string>")).alias("all_columns"), "description",
    )


def title_cased(name: Column) -> Column:
    """True when every run of letters starts upper case and continues lower case."""
    return ~name.rlike(r"(?U)(^|[^\p{L}])\p{Ll}") & ~name.rlike(r"(?U)\p{L}\p{Lu}")


def _first_seen_distinct(items: Column) -> Column:
    """Distinct non-empty items in rank order (items are ``struct<rank, value>``)."""
    ordered = F.transform(F.array_sort(items), lambda s: s["value"])
    return F.array_distinct(F.filter(ordered, lambda v: v.isNotNull() & (v != "")))


def pattern_insights(requests: DataFrame, column_hits: DataFrame) -> DataFrame:
    """Distinct business names and semantic types among each request's column hits."""
    per = column_hits.groupBy("query_id").agg(
        F.collect_list(F.struct("rank", F.col("business_name").alias("value"))).alias("names"),
        F.collect_list(F.struct("rank", F.col("semantic_type").alias("value"))).alias("types"),
    )
    names = _first_seen_distinct(F.col("names"))
    empty = F.array().cast("array<string>")
    convention = F.when(
        F.exists(names, lambda n: n.contains(" ") & title_cased(n)), F.lit("title_case_with_spaces")
    )
    return (
        requests.where(usable(F.col("embedding")))
        .select("query_id")
        .join(per, "query_id", "left")
        .select(
            "query_id",
            F.coalesce(names, empty).alias("business_names"),
            F.coalesce(_first_seen_distinct(F.col("types")), empty).alias("semantic_types"),
            convention.alias("naming_convention"),
            empty.alias("description_patterns"),
        )
    )


def _words(text: Column) -> Column:
    return F.size(F.filter(F.split(text, r"(?U)\s+"), lambda w: w != ""))


def consistency_guidance(requests: DataFrame, column_hits: DataFrame, dataset_hits: DataFrame) -> DataFrame:
    """Guidance per request from its column hits, then dataset hits, of the kinds searched."""
    reqs = requests.where(usable(F.col("embedding"))).select("query_id", "search_type")
    cols = column_hits.select(
        "query_id", F.lit(0).alias("kind"), "rank", "business_name", "semantic_type", "description"
    )
    dsets = dataset_hits.select(
        "query_id", F.lit(1).alias("kind"), "rank",
        F.lit(None).cast("string").alias("business_name"), F.lit(None).cast("string").alias("semantic_type"), "description",
    )
    hits = (
        cols.unionByName(dsets)
        .join(reqs, "query_id")
        .where(F.when(F.col("kind") == 0, searches_columns(F.col("search_type"))).otherwise(searches_datasets(F.col("search_type"))))
    )
    desc = F.col("description")
    per = hits.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sort_array(F.collect_list(F.struct("kind", "rank", "business_name"))).alias("names"),
        F.array_sort(F.collect_set(F.when(F.col("semantic_type") != "", F.col("semantic_type")))).alias("types"),
        F.avg(F.when(desc.isNotNull() & (desc != ""), _words(desc))).alias("mean_words"),
    )
    names = F.slice(
        F.filter(F.transform("names", lambda s: s["business_name"]), lambda n: n.isNotNull() & (n != "")), 1, 3
    )
    n = F.coalesce(F.col("hits"), F.lit(0))
    guidance = F.when(n == 0, F.array(F.lit(NO_PATTERNS))).otherwise(
        F.array_compact(
            F.array(
                F.when(F.size(names) > 0, F.concat(F.lit(NAMING), F.array_join(names, ", "))),
                F.when(F.size("types") > 0, F.concat(F.lit(TYPES), F.array_join("types", ", "))),
                F.when(
                    F.col("mean_words").isNotNull(),
                    F.format_string(STYLE.replace("{}", "%d"), F.floor("mean_words").cast("long")),
                ),
                F.when(n >= 3, F.lit(STRONG)).otherwise(F.lit(LIMITED)),
            )
        )
    )
    return reqs.join(per, "query_id", "left").select("query_id", n.cast("int").alias("hits"), guidance.alias("guidance"))


def _joined(*parts: str) -> Column:
    return F.concat_ws(" ", *[F.coalesce(F.col(p), F.lit("")) for p in parts])


# The text by which each kind of row is found.
DATASET_TEXT = ("description", "answerable_questions")
COLUMN_TEXT = ("description", "business_name", "semantic_type")
REQUEST_TEXT = ("search_context",)


def embed_metadata(dataset_records: DataFrame, column_records: DataFrame, requests: DataFrame) -> DataFrame:
    """Hashed-token vectors of the searchable text of every record and request."""
    def texts(df: DataFrame, kind: str, key: str, parts: tuple[str, ...]) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), _joined(*parts).alias("text"))

    rows = (
        texts(dataset_records, "dataset", "object_id", DATASET_TEXT)
        .unionByName(texts(column_records, "column", "object_id", COLUMN_TEXT))
        .unionByName(texts(requests, "request", "query_id", REQUEST_TEXT))
    )
    counted = rows.select("kind", "id", "text", F.size(tokens(F.col("text"))).cast("int").alias("tokens"))
    return hashed_embedding(counted, "text").select("kind", "id", "tokens", "embedding")


def search_by_text(requests: DataFrame, column_records: DataFrame, dataset_records: DataFrame) -> DataFrame:
    """The column and dataset records whose own text is most like that of each request.

    Texts are compared by their token counts, so stored vectors are not needed and neither
    case nor word order matters.  A text without tokens finds nothing and is never found.
    """
    def counted(df: DataFrame, key: str, parts: tuple[str, ...]) -> DataFrame:
        return df.select(key, bucket_counts(_joined(*parts)).alias("vec")).where(F.exists("vec", lambda n: n > 0))

    def hits(kind: str, asked: Column, records: DataFrame, parts, k: int, threshold: float, name: str, parent: str) -> DataFrame:
        found = exact_neighbours(
            counted(requests.where(asked), "query_id", REQUEST_TEXT), counted(records, "object_id", parts), k, threshold,
            max_records_per_block=TEXT_BLOCK, places=9,
        )
        fields = records.select("object_id", F.col(name).alias("name"), F.col(parent).alias("parent"), "description")
        return found.join(fields, "object_id").select(
            "query_id", F.lit(kind).alias("kind"), F.col("rank").cast("int").alias("rank"),
            "object_id", "name", "parent", "description", F.round("similarity", 3).alias("similarity"),
        )

    asked = F.col("search_type")
    return hits(
        "column", searches_columns(asked), column_records, COLUMN_TEXT, COLUMN_K, COLUMN_THRESHOLD, "business_name", "parent_table"
    ).unionByName(
        hits("dataset", searches_datasets(asked), dataset_records, DATASET_TEXT, DATASET_K, DATASET_THRESHOLD, "table_name", "athena_table_name")
    )


def column_precedents(catalog_columns: DataFrame, column_records: DataFrame) -> DataFrame:
    """Documented columns that the metadata of each undocumented column should follow.

    A declared column without a record of its own is looked up by its business name and
    area, once per distinct text.  ``precedent`` is strong from three hits on.
    """
    from colscope.functions.naming import business_name
    from colscope.operators.enrich import area_expr

    key = ["database", "table_name", "column_name"]
    documented = column_records.select(F.col("parent_table").alias("_parent"), F.col("column_name").alias("_column")).distinct()
    same = (F.concat_ws(".", "database", "table_name") == F.col("_parent")) & (F.col("column_name") == F.col("_column"))
    text = F.concat_ws(" ", business_name(F.col("column_name")), area_expr(F.col("column_name")))
    missing = catalog_columns.select(key).distinct().join(documented, same, "left_anti").withColumn("search_text", text)
    asked = missing.select(F.col("search_text").alias("query_id")).distinct()

    def counted(df: DataFrame, id_column: str, searched: Column) -> DataFrame:
        return df.select(id_column, bucket_counts(searched).alias("vec")).where(F.exists("vec", lambda n: n > 0))

    hits = exact_neighbours(
        counted(asked, "query_id", F.col("query_id")), counted(column_records, "object_id", _joined(*COLUMN_TEXT)),
        COLUMN_K, COLUMN_THRESHOLD, places=9,
    )

    def ranked(field: str) -> Column:
        return F.collect_list(F.struct("rank", F.col(field).alias("value")))

    found = hits.join(column_records.select("object_id", "business_name", "semantic_type"), "object_id").groupBy("query_id").agg(
        F.transform(F.array_sort(ranked("object_id")), lambda s: s["value"]).alias("object_ids"),
        _first_seen_distinct(ranked("business_name")).alias("similar_names"),
        _first_seen_distinct(ranked("semantic_type")).alias("semantic_types"),
    )
    n = F.coalesce(F.size("object_ids"), F.lit(0))
    lists = [F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c) for c in ("object_ids", "similar_names", "semantic_types")]
    precedent = F.when(n >= 3, "strong").when(n >= 1, "limited").otherwise("none")
    return missing.join(found, F.col("search_text") == F.col("query_id"), "left").select(
        *key, "search_text", *lists, precedent.alias("precedent")
    )


GROUP_THRESHOLD = 0.85


def column_similarity_groups(column_records: DataFrame, threshold: float = GROUP_THRESHOLD) -> DataFrame:
    """Records linked transitively by cosine similarity of at least ``threshold``.

    Links come from the blocked exact search of every record against every
    record, of which only as many as connect the records leave a task; groups
    are the connected components of the links.
    """
    from colscope.functions.graph import connected_components

    vecs = _vectors(column_records, "object_id")
    pairs = exact_neighbours(vecs.withColumnRenamed("object_id", "query_id"), vecs, None, threshold)
    edges = pairs.select(F.col("query_id").alias("src"), F.col("object_id").alias("dst"))
    comps = connected_components(edges)
    names = column_records.select(F.col("object_id").alias("node"), "business_name")
    groups = comps.join(names, "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.array_sort(F.collect_set("business_name")).alias("names"),
    )
    return comps.join(groups, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("object_id"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("long"),
        "names",
    )


#: Most cells that the approximate search cuts the space into: 8 MB of pivots.
MAX_CELLS = 16_384
#: Rows of requests and their cells that a task holds together.
PROBES_AT_ONCE = 20_000


def approx_similar_columns(
    requests: DataFrame,
    column_records: DataFrame,
    k: int = COLUMN_K,
    threshold: float = COLUMN_THRESHOLD,
    cells: int | None = None,
    probes: int | None = None,
    slice_records: int = 20_000,
) -> DataFrame:
    """Approximate column search: exact cosine only within the nearest cells of each request.

    The space is cut into cells around pivot records (the records with the
    smallest id hashes, so the choice is repeatable); every record joins the
    cell of its nearest pivot, every request probes the ``probes`` cells with
    the nearest pivots, and exact cosine runs per (cell, requests of the cell)
    in one cogroup task, or one per ``slice_records`` records of a large cell.  Recall grows with ``probes`` (by default a sixth of
    the cells, at least 8); no training pass is needed, so the index costs
    one pass over the records.
    """
    import numpy as np

    from colscope.functions.vectors import DIMENSIONS, _top_block

    recs = _vectors(column_records, "object_id")
    reqs = _vectors(requests, "query_id")
    n = recs.count()
    cells = cells or max(2, min(MAX_CELLS, int(n**0.5 // 2)))
    # Probing a fixed share of the cells keeps recall steady as the catalog grows.
    probes = probes or min(cells, max(8, -(-cells // 6)))
    # The pivots (at most MAX_CELLS x 64 floats) travel with the task closures.
    pivot_rows = recs.orderBy(F.xxhash64("object_id"), "object_id").limit(cells).select("vec").collect()
    pivots = np.array([np.asarray(r["vec"], dtype=np.float64) for r in pivot_rows] or [np.ones(DIMENSIONS)])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def nearest(count: int, key: str, key_type):
        def run(batches):
            import pandas as pd

            step = max(1, PROBES_AT_ONCE // count)
            # A request's vector goes to every cell that it probes, so few requests are held together.
            for pdf in (whole.iloc[at : at + step] for whole in batches for at in range(0, len(whole), step)):
                q = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
                q /= np.linalg.norm(q, axis=1, keepdims=True)
                order = np.argsort(-(q @ pivots.T), axis=1, kind="stable")[:, :count]
                yield pd.DataFrame(
                    {
                        key: np.repeat(pdf[key].to_numpy(), order.shape[1]).astype(key_type),
                        "vec": np.repeat(pdf["vec"].to_numpy(), order.shape[1]),
                        "cell": order.reshape(-1).astype("int32"),
                    }
                )

        return run

    rec_cells = recs.mapInPandas(nearest(1, "object_id", object), "object_id string, vec array<float>, cell int")
    probes_df = reqs.mapInPandas(nearest(probes, "query_id", "int64"), "query_id long, vec array<float>, cell int")
    # A cell that many records share is cut into slices; each request of the cell goes to all of them.
    rec_cells = rec_cells.checkpoint()
    sizes = F.broadcast(rec_cells.groupBy("cell").agg(F.ceil(F.count("*") / slice_records).cast("int").alias("slices")))
    rec_cells = rec_cells.join(sizes, "cell").withColumn("slice", F.pmod(F.xxhash64("object_id"), "slices").cast("int")).drop("slices")
    probes_df = probes_df.join(sizes, "cell").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    hits = (
        probes_df.groupBy("cell", "slice")
        .cogroup(rec_cells.groupBy("cell", "slice"))
        .applyInPandas(_top_block(k, threshold), "query_id long, object_id string, similarity double")
    )
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("object_id").asc())
    top = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    fields = column_records.select("object_id", "column_name", "parent_table", "business_name", "semantic_type")
    return top.join(fields, "object_id").select(
        "query_id", F.col("rank").cast("int"), "object_id", "column_name", "parent_table", "business_name", "semantic_type",
        F.round("similarity", 3).alias("similarity"),
    )


# DuckDB SQL stating the catalog status over the same tables, used to test it.
CATALOG_STATUS_SQL = """
WITH s AS (
  SELECT 'DatasetMetadata' AS catalog, count(*) AS records,
         count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 64 AND (list_max(embedding) > 0 OR list_min(embedding) < 0)) AS usable_vectors
  FROM dataset_records
  UNION ALL
  SELECT 'Column', count(*),
         count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 64 AND (list_max(embedding) > 0 OR list_min(embedding) < 0))
  FROM column_records
)
SELECT catalog, records, usable_vectors, records > 0 AS has_data, (SELECT max(records) = 0 FROM s) AS cold_start FROM s
"""
