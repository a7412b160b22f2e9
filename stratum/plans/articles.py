"""Articles: search-response JSON -> flat raw table -> fact and three dimensions -> reports.

The flat table expands every object and explodes every array of the
responses (see ``stratum.operators.nested``).  The fact keeps one row per flat
row (not deduplicated); the headline, byline and multimedia dimensions keep
distinct rows per article.  Reports count the fact left-joined to the three
dimensions on ``article_id``, so an article weighs by its fan-out; they are
computed from per-article weights instead of building the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions import day_label, month_label
from stratum.operators.joins import fanout_weights, star_join, weighted_star_aggregate
from stratum.operators.nested import flatten_nested
from stratum.plans.common import pick
from stratum.session import checkpointed, use_pipeline_conf
from stratum.sinks.tables import table_writer
from stratum.sources.landing import read_json_landing

FLAT = "bronze.articles"
FACT = "silver.fact_articles"
HEADLINE = "silver.dim_headline"
BYLINE = "silver.dim_byline"
MULTIMEDIA = "silver.dim_multimedia"
DAILY = "gold.daily_kpis"
MONTHLY = "gold.monthly_kpis"
BY_SECTION = "gold.articles_by_section"
BY_SOURCE = "gold.articles_by_source"
BY_TYPE = "gold.articles_by_document_type"
AUTHORS = "gold.authors_monthly"

DOC = "response_0_docs_1_"
ARTICLE_ID = f"{DOC}_id_2"

# Fact columns: (output name, flat doc field, type).
FACT_FIELDS = [
    ("abstract", "abstract", "string"),
    ("document_type", "document_type", "string"),
    ("lead_paragraph", "lead_paragraph", "string"),
    ("news_desk", "news_desk", "string"),
    ("pub_date", "pub_date", "timestamp"),
    ("section_name", "section_name", "string"),
    ("snippet", "snippet", "string"),
    ("source", "source", "string"),
    ("type_of_material", "type_of_material", "string"),
    ("uri", "uri", "string"),
    ("web_url", "web_url", "string"),
    ("word_count", "word_count", "bigint"),
]

# Dimension columns: (output name, flat column).
HEADLINE_FIELDS = [
    ("content_kicker", f"{DOC}headline_2_content_kicker_3"),
    ("kicker", f"{DOC}headline_2_kicker_3"),
    ("headline_main", f"{DOC}headline_2_main_3"),
    ("headline_name", f"{DOC}headline_2_name_3"),
    ("print_headline", f"{DOC}headline_2_print_headline_3"),
    ("seo", f"{DOC}headline_2_seo_3"),
    ("headline_sub", f"{DOC}headline_2_sub_3"),
]
BYLINE_FIELDS = [
    ("byline", f"{DOC}byline_2_original_3"),
    ("byline_organization", f"{DOC}byline_2_organization_3"),
    ("byline_firstname", f"{DOC}byline_2_person_3_firstname_4"),
    ("byline_lastname", f"{DOC}byline_2_person_3_lastname_4"),
    ("byline_middlename", f"{DOC}byline_2_person_3_middlename_4"),
    ("byline_qualifier", f"{DOC}byline_2_person_3_qualifier_4"),
    ("byline_role", f"{DOC}byline_2_person_3_role_4"),
    ("byline_title", f"{DOC}byline_2_person_3_title_4"),
]
MULTIMEDIA_FIELDS = [
    ("multimedia_caption", f"{DOC}multimedia_2_caption_3", "string"),
    ("multimedia_credit", f"{DOC}multimedia_2_credit_3", "string"),
    ("multimedia_crop_name", f"{DOC}multimedia_2_crop_name_3", "string"),
    ("multimedia_height", f"{DOC}multimedia_2_height_3", "bigint"),
    ("multimedia_rank", f"{DOC}multimedia_2_rank_3", "bigint"),
    ("multimedia_subtype", f"{DOC}multimedia_2_subType_3", "string"),
    ("multimedia_subtype_2", f"{DOC}multimedia_2_subtype_3_2", "string"),
    ("multimedia_type", f"{DOC}multimedia_2_type_3", "string"),
    ("multimedia_url", f"{DOC}multimedia_2_url_3", "string"),
    ("multimedia_width", f"{DOC}multimedia_2_width_3", "bigint"),
]


# The flat table's documented column order: response fields level by level
# (top level, docs and meta, then nested objects and exploded arrays).
FLAT_COLUMNS = [
    "copyright_0", "status_0",
    f"{DOC}_id_2", f"{DOC}abstract_2", f"{DOC}document_type_2", f"{DOC}lead_paragraph_2",
    f"{DOC}news_desk_2", f"{DOC}print_page_2", f"{DOC}print_section_2", f"{DOC}pub_date_2",
    f"{DOC}section_name_2", f"{DOC}snippet_2", f"{DOC}source_2", f"{DOC}type_of_material_2",
    f"{DOC}uri_2", f"{DOC}web_url_2", f"{DOC}word_count_2",
    "response_0_meta_1_hits_2", "response_0_meta_1_offset_2", "response_0_meta_1_time_2",
    f"{DOC}byline_2_organization_3", f"{DOC}byline_2_original_3",
    f"{DOC}headline_2_content_kicker_3", f"{DOC}headline_2_kicker_3", f"{DOC}headline_2_main_3",
    f"{DOC}headline_2_name_3", f"{DOC}headline_2_print_headline_3", f"{DOC}headline_2_seo_3",
    f"{DOC}headline_2_sub_3",
    f"{DOC}multimedia_2_caption_3", f"{DOC}multimedia_2_credit_3", f"{DOC}multimedia_2_crop_name_3",
    f"{DOC}multimedia_2_height_3", f"{DOC}multimedia_2_rank_3", f"{DOC}multimedia_2_subType_3",
    f"{DOC}multimedia_2_subtype_3_2", f"{DOC}multimedia_2_type_3", f"{DOC}multimedia_2_url_3",
    f"{DOC}multimedia_2_width_3",
    f"{DOC}byline_2_person_3_firstname_4", f"{DOC}byline_2_person_3_lastname_4",
    f"{DOC}byline_2_person_3_middlename_4", f"{DOC}byline_2_person_3_organization_4",
    f"{DOC}byline_2_person_3_qualifier_4", f"{DOC}byline_2_person_3_rank_4",
    f"{DOC}byline_2_person_3_role_4", f"{DOC}byline_2_person_3_title_4",
    f"{DOC}multimedia_2_legacy_3_xlarge_4",
]


def response_type() -> T.StructType:
    """The documented structure of one response."""
    text = lambda names: [T.StructField(n, T.StringType()) for n in names.split()]
    whole = lambda names: [T.StructField(n, T.LongType()) for n in names.split()]
    part = lambda name, fields: T.StructField(name, T.StructType(fields))
    many = lambda name, fields: T.StructField(name, T.ArrayType(T.StructType(fields)))
    person = text("firstname lastname middlename organization qualifier role title") + whole("rank")
    image = text("caption credit crop_name subType subtype type url") + whole("height rank width")
    doc = [
        *text("_id abstract document_type lead_paragraph news_desk print_page print_section pub_date"),
        *text("section_name snippet source type_of_material uri web_url"),
        *whole("word_count"),
        part("byline", [*text("organization original"), many("person", person)]),
        part("headline", text("content_kicker kicker main name print_headline seo sub")),
        many("multimedia", [*image, part("legacy", text("xlarge"))]),
    ]
    response = [many("docs", doc), part("meta", whole("hits offset time"))]
    return T.StructType([*text("copyright status"), part("response", response)])


def iso_instant(c: Column) -> Column:
    """ISO-8601 text with '+0000', '+00:00' or 'Z' as an instant."""
    colon = F.regexp_replace(c, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return colon.try_cast("timestamp")


def flatten_articles(raw: DataFrame) -> DataFrame:
    """Flatten the responses; documented columns come first in their order, then any others."""
    flat = flatten_nested(raw)
    known = [c for c in FLAT_COLUMNS if c in flat.columns]
    rest = [c for c in flat.columns if c not in set(known)]
    return flat.select(*[F.col(f"`{c}`") for c in known + rest])


def fact_articles(flat: DataFrame) -> DataFrame:
    cols = [pick(flat, ARTICLE_ID, "article_id", "string")]
    for out, field, typ in FACT_FIELDS:
        src = f"{DOC}{field}_2"
        if field == "pub_date":
            c = iso_instant(F.col(src)) if src in flat.columns else F.lit(None).cast("timestamp")
            cols.append(c.alias(out))
        else:
            cols.append(pick(flat, src, out, typ))
    return flat.select(*cols)


def headline_dim(flat: DataFrame) -> DataFrame:
    cols = [pick(flat, ARTICLE_ID, "article_id", "string")]
    cols += [pick(flat, src, out, "string") for out, src in HEADLINE_FIELDS]
    return flat.select(*cols).distinct()


def byline_dim(flat: DataFrame) -> DataFrame:
    cols = [pick(flat, ARTICLE_ID, "article_id", "string")]
    cols += [pick(flat, src, out, "string") for out, src in BYLINE_FIELDS]
    return flat.select(*cols).distinct()


def multimedia_dim(flat: DataFrame) -> DataFrame:
    cols = [pick(flat, ARTICLE_ID, "article_id", "string")]
    cols += [pick(flat, src, out, typ) for out, src, typ in MULTIMEDIA_FIELDS]
    return flat.select(*cols).distinct()


def articles_joined(fact: DataFrame, dims: list[DataFrame]) -> DataFrame:
    """One wide row for every combination of an article's headline, author and picture rows."""
    return star_join(fact, "article_id", dims)


def fanout_report(fact: DataFrame, dims: list[DataFrame], label: Column, label_name: str,
                  by: str | None = None, with_avg: bool = True) -> DataFrame:
    """Joined-row count (and weighted average word count) per label [and column]."""
    group = {label_name: label, **({by: F.col(by)} if by else {})}
    return weighted_star_aggregate(
        fact,
        "article_id",
        dims,
        group,
        "total_articles",
        avg_of="word_count" if with_avg else None,
        avg_name="avg_word_count",
    )


def daily_kpis(fact, dims):
    return fanout_report(fact, dims, day_label("pub_date"), "date")


def monthly_kpis(fact, dims):
    return fanout_report(fact, dims, month_label("pub_date"), "month")


def by_column(fact, dims, column: str):
    return fanout_report(fact, dims, day_label("pub_date"), "date", by=column, with_avg=False)


REPORT_COLUMNS = ["section_name", "source", "document_type"]


def report_base(fact: DataFrame, dims: list[DataFrame]) -> DataFrame:
    """Weighted fact rows shared by all five fan-out reports.

    One row per (article, day, section, source, document type) holding the
    joined-row count and the weighted sum and count of ``word_count``.  The
    fact is scanned once, combined map-side, and joined once to the
    per-article fan-out weights; every report is a small roll-up of this.
    """
    wc = F.col("word_count").cast("double")
    pre = fact.groupBy("article_id", day_label("pub_date").alias("date"), *REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(wc).alias("_sx"), F.count(wc).alias("_cx")
    )
    w = fanout_weights("article_id", dims)
    joined = pre.join(w, "article_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1).cast("bigint")))
    return joined.select(
        "date",
        *REPORT_COLUMNS,
        (F.col("_n") * F.col("weight")).alias("rows"),
        (F.col("_sx") * F.col("weight")).alias("wc_sum"),
        (F.col("_cx") * F.col("weight")).alias("wc_count"),
    )


def rollup(base: DataFrame, label: Column, label_name: str, by: str | None = None, with_avg: bool = True) -> DataFrame:
    """One report from :func:`report_base`: joined-row count (and average word count)."""
    aggs = [F.sum("rows").cast("bigint").alias("total_articles")]
    if with_avg:
        aggs.append(F.try_divide(F.sum("wc_sum"), F.sum("wc_count")).alias("avg_word_count"))
    return base.groupBy(label.alias(label_name), *([F.col(by)] if by else [])).agg(*aggs)


def daily_kpis_by_article(fact: DataFrame) -> DataFrame:
    """Each distinct article counted once per day; word count averaged over articles."""
    articles = fact.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.first("pub_date", ignorenulls=True).alias("pub_date"),
        F.first("word_count", ignorenulls=True).alias("word_count"),
    )
    return articles.groupBy(day_label("pub_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_articles"), F.avg("word_count").alias("avg_word_count")
    )


def authors_monthly(fact: DataFrame, byline: DataFrame) -> DataFrame:
    """Per author and month: articles, those with other authors, and words in full for each author.

    An author is a first and last name as written; one of them may be missing.  An article
    counts once for each author, however many fact and byline rows it has.
    """
    named = byline.where("article_id IS NOT NULL AND coalesce(byline_firstname, byline_lastname) IS NOT NULL")
    author = F.struct(F.col("byline_firstname").alias("firstname"), F.col("byline_lastname").alias("lastname"))
    authors = named.groupBy("article_id").agg(F.collect_set(author).alias("authors"))
    articles = fact.where("article_id IS NOT NULL").groupBy("article_id").agg(F.max("pub_date").alias("pub_date"), F.max("word_count").alias("words"))
    written = articles.join(authors, "article_id").select(
        F.inline("authors"), month_label("pub_date").alias("month"), (F.size("authors") > 1).alias("shared"), "words"
    )
    return written.groupBy("firstname", "lastname", "month").agg(
        F.count("*").alias("articles"), F.count_if("shared").alias("shared_articles"), F.sum("words").alias("words")
    )


def read_articles(spark: SparkSession, landing: str, schema_location: str | None = None) -> DataFrame:
    """Article JSON files with case-sensitive field names, flattened.

    The documented columns are always there, even if a delivery has no authors or images.
    """
    return flatten_articles(read_json_landing(spark, landing, True, schema_location, response_type()))


def run_batch(
    spark: SparkSession, landing: str, warehouse: str | None = None, schema_location: str | None = None
) -> dict[str, DataFrame]:
    """The whole batch articles job: flat, fact, three dimensions, five reports.

    Tables are folders under ``warehouse``, or named tables of the catalog without one.

    Field names are read case-sensitively; the flat table's names are unique
    ignoring case, so later steps run with the session's usual setting.  With
    ``schema_location`` the inferred response schema is kept and reused.
    """
    use_pipeline_conf(spark)
    save = table_writer(warehouse)
    before = spark.conf.get("spark.sql.caseSensitive", "false")
    try:
        flat = save(read_articles(spark, landing, schema_location), FLAT)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    fact = save(fact_articles(flat), FACT)
    head = save(headline_dim(flat), HEADLINE)
    byl = save(byline_dim(flat), BYLINE)
    media = save(multimedia_dim(flat), MULTIMEDIA)
    base = checkpointed(report_base(fact, [head, byl, media]))
    day = F.col("date")
    out = {FLAT: flat, FACT: fact, HEADLINE: head, BYLINE: byl, MULTIMEDIA: media}
    out[DAILY] = save(rollup(base, day, "date"), DAILY)
    out[MONTHLY] = save(rollup(base, F.substring(day, 1, 7), "month"), MONTHLY)
    out[BY_SECTION] = save(rollup(base, day, "date", "section_name", False), BY_SECTION)
    out[BY_SOURCE] = save(rollup(base, day, "date", "source", False), BY_SOURCE)
    out[BY_TYPE] = save(rollup(base, day, "date", "document_type", False), BY_TYPE)
    return out
