"""Cultural centre directory: centre keys, provinces, mail tokens and domains.

The ``mail`` cell is free text holding zero or more addresses. Tokens are the
white-space separated runs; a token is an address when it contains '@'.
Addresses are not cleaned any further, so malformed ones stay visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca import config as C
from comarca.functions.codes import floor_or_zero, province_short_name
from comarca.functions.text import WHITE_SPACE_CLASS, mail_domain, mail_domain_first_label, white_space_tokens
from comarca.operators.ordered import row_id


def province_dim(centres: DataFrame) -> DataFrame:
    """Distinct (province_id, short name) pairs of the directory."""
    return centres.select("province_id", province_short_name(F.col("province")).alias("province")).distinct()


def centre_facts(centres: DataFrame) -> DataFrame:
    """Per listing: department_id (0 if unknown) and capacity (floor, 0 if
    unknown). What the reports count; no key is needed for that."""
    return centres.select(
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        floor_or_zero(F.col("capacity")).alias("capacity"),
    )


def keyed_centres(centres: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Listings with ``centre_id``: their 0-based rank by source (binary
    text order) then pos, without gaps. Keeps the source columns."""
    return row_id(centres, ["source"], "pos", "centre_id", bucket_rows)


def centre_table(centres: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Centre table of the model: centre_id, department_id, capacity."""
    keyed = keyed_centres(centres.select("source", "pos", "department_id", "capacity"), bucket_rows)
    return keyed.select(
        "centre_id",
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        floor_or_zero(F.col("capacity")).alias("capacity"),
    )


def mail_tokens(centres: DataFrame) -> DataFrame:
    """One row per token occurrence of each listing's mail cell; a cell with
    no token (NULL or only white space) gives one row with a NULL token."""
    return centres.select("source", "pos", F.explode_outer(white_space_tokens(F.col("mail"))).alias("token"))


def mail_rejects(centres: DataFrame) -> DataFrame:
    """Tokens that yield no address: 'empty' cells and tokens without '@'."""
    tokens = mail_tokens(centres)
    return tokens.filter(F.col("token").isNull() | ~F.col("token").contains("@")).withColumn(
        "reason", F.when(F.col("token").isNull(), F.lit("empty")).otherwise(F.lit("no_at"))
    )


def _address_tokens(df: DataFrame, *keep: str) -> DataFrame:
    """Address tokens (containing '@') of each row, one row per occurrence."""
    return df.select(*keep, F.explode(white_space_tokens(F.col("mail"))).alias("mail")).filter(
        F.col("mail").contains("@")
    )


def mail_dim(centres: DataFrame, first_label_rule: bool = False) -> DataFrame:
    """Distinct address tokens (compared exactly) with their domain label.

    The domain is derived after de-duplication, once per distinct address.
    """
    rule = mail_domain_first_label if first_label_rule else mail_domain
    return _address_tokens(centres.select("mail")).distinct().select("mail", rule(F.col("mail")).alias("domain"))


def centre_mail_bridge(centres: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """(centre_id, mail) per address token occurrence; not de-duplicated."""
    return centre_mail_bridge_from_keyed(keyed_centres(centres.select("source", "pos", "mail"), bucket_rows))


def centre_mail_bridge_from_keyed(keyed: DataFrame) -> DataFrame:
    """The bridge from listings that already carry ``centre_id``."""
    return _address_tokens(keyed, "centre_id")


def department_links(centres: DataFrame) -> DataFrame:
    """Address links with the listing's department (0 if unknown): the rows
    a department's mail domain is chosen from. No key is needed."""
    facts = centres.select(F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"), "mail")
    return _address_tokens(facts, "department_id")


def shared_mail_addresses(centres: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Addresses linked to two or more distinct centres.

    Distinct counts are planned by Spark as a de-duplicating aggregate on
    (mail, centre) followed by a partially aggregated count per mail, so a
    widely shared address never gathers its raw links in one task.
    """
    keyed = keyed_centres(centres.select("source", "pos", "department_id", "mail"), bucket_rows)
    links = _address_tokens(keyed, "centre_id", "department_id").withColumn(
        "department_id", F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint")
    )
    per_mail = links.groupBy("mail").agg(
        F.countDistinct("centre_id").alias("centres"),
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("department_id").alias("departments"),
    )
    return per_mail.filter(F.col("centres") >= 2)


def domain_link_counts(centres: DataFrame, bucket_rows: int = C.ORDER_BUCKET_ROWS) -> DataFrame:
    """Links and distinct centres per department and domain label."""
    keyed = keyed_centres(centres.select("source", "pos", "department_id", "mail"), bucket_rows)
    links = _address_tokens(keyed, "centre_id", "department_id")
    return links.groupBy(
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        mail_domain(F.col("mail")).alias("domain"),
    ).agg(F.count(F.lit(1)).alias("links"), F.countDistinct("centre_id").alias("centres"))


def centre_repeat_listings(centres: DataFrame) -> DataFrame:
    """Groups of listings equal in every column but source and pos (NULL
    equal to NULL), with their earliest position and number of copies.

    One aggregate over all content columns; partial aggregation collapses a
    heavily repeated listing before the shuffle. The earliest position is a
    text-keyed ``min``, so Spark runs this as a sort-based aggregate; with
    nearly every listing its own group, a hash aggregate would spill to the
    same sort, so nothing is lost.
    """
    content = [c for c in centres.columns if c not in ("source", "pos")]
    grouped = centres.groupBy(*content).agg(
        F.min(F.struct("source", "pos")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.filter(F.col("copies") >= 2).select(
        F.col("_first.source").alias("first_source"),
        F.col("_first.pos").alias("first_pos"),
        "name",
        "department_id",
        "copies",
    )


def centre_seats_by_department(centres: DataFrame) -> DataFrame:
    """Listings, known seats and listings of unknown capacity per raw
    department_id (NULL is its own group)."""
    unknown = F.col("capacity").isNull() | F.isnan(F.col("capacity"))
    return centres.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum(F.when(~unknown, F.floor(F.col("capacity")))), F.lit(0)).cast("bigint").alias("seats"),
        F.count(F.when(unknown, F.lit(1))).alias("unknown"),
    )


def centre_mail_quality(centres: DataFrame) -> DataFrame:
    """Per department (0 if unknown): listings, listings with at least one
    address token, listings whose tokens are all malformed (none holds
    '@'), listings with no token at all (NULL or blank cell), and address
    links.

    The token checks are array functions evaluated on each listing, so no
    token rows are generated; one aggregate with partial aggregation before
    the shuffle absorbs a hot department.
    """
    tokens = white_space_tokens(F.col("mail"))
    has_token = F.coalesce(F.size(tokens), F.lit(0)) > 0
    addresses = F.coalesce(F.size(F.filter(tokens, lambda t: t.contains("@"))), F.lit(0))
    rows = centres.select(
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        has_token.alias("_has_token"),
        F.greatest(addresses, F.lit(0)).alias("_addresses"),
    )
    return rows.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("_addresses") > 0, F.lit(1))).alias("with_address"),
        F.count(F.when(F.col("_has_token") & (F.col("_addresses") == 0), F.lit(1))).alias("malformed_only"),
        F.count(F.when(~F.col("_has_token"), F.lit(1))).alias("no_mail"),
        F.sum("_addresses").cast("bigint").alias("address_links"),
    )


def management_counts(centres: DataFrame) -> DataFrame:
    """Listings and seats (unknown capacity as 0) per department (0 if
    unknown) and management type (NULL is its own group), with each group's
    share of the department's listings.

    The share's window runs over the aggregated rows, a handful per
    department, so a hot department is never gathered as raw listings.
    """
    facts = centres.select(
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        "management",
        floor_or_zero(F.col("capacity")).alias("capacity"),
    )
    counts = facts.groupBy("department_id", "management").agg(
        F.count(F.lit(1)).alias("centres"), F.sum("capacity").cast("bigint").alias("seats")
    )
    return counts.withColumn("share", F.col("centres") / F.sum("centres").over(Window.partitionBy("department_id")))


def mail_pieces(centres: DataFrame) -> DataFrame:
    """The parts of each listing's mail cell that can be an address, each once:
    cut at white space, commas and semicolons, lower-cased, without dots at the
    end. ``usable`` tells whether a part is one: something before a single '@',
    and two or more labels between dots after it."""
    parts = F.regexp_extract_all("mail", F.lit(f"[^{WHITE_SPACE_CLASS},;]+"), 0)
    pieces = F.array_distinct(F.transform(parts, lambda p: F.regexp_replace(F.lower(p), r"\.+\z", "")))
    listed = centres.select("source", "pos", "department_id", "name", F.explode(pieces).alias("mail"))
    return listed.where("mail != ''").withColumn("usable", F.col("mail").rlike(r"\A[^@]+@[^@.]+(\.[^@.]+)+\z"))


def contact_list(pieces: DataFrame) -> DataFrame:
    """Every usable address once: the listings that hold it, their distinct
    departments and the name of the first of them by source and position.

    Links are summed per address and department first, so an address shared by
    very many centres reaches the second step as one row per department.
    """
    per_department = pieces.where("usable").groupBy("mail", "department_id").agg(
        F.count(F.lit(1)).alias("listings"), F.min(F.struct("source", "pos", "name")).alias("first")
    )
    return per_department.groupBy("mail").agg(
        F.sum("listings").cast("bigint").alias("listings"),
        F.count("department_id").alias("departments"),
        F.min("first")["name"].alias("name"),
    )


def centre_positions(centres: DataFrame) -> DataFrame:
    """Centres with a known position on the globe: department_id (0 if unknown),
    capacity, latitude and longitude."""
    # NaN is greater than any number, so the upper limits leave it out.
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return centres.where(on_globe).select(
        F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id"),
        floor_or_zero(F.col("capacity")).alias("capacity"),
        "latitude",
        "longitude",
    )


def capacity_bands(centres: DataFrame, threshold: int = C.LARGE_CENTRE_SEATS) -> DataFrame:
    """Centres per department (0 if unknown) whose capacity is unknown, up to
    ``threshold`` seats, or above it."""
    unknown = F.col("capacity").isNull() | F.isnan("capacity")
    above = ~unknown & (F.floor("capacity") > threshold)
    return centres.groupBy(F.coalesce(F.col("department_id"), F.lit(0)).cast("bigint").alias("department_id")).agg(
        F.count(F.when(unknown, 1)).alias("unknown"),
        F.count(F.when(~unknown & ~above, 1)).alias("up_to_threshold"),
        F.count(F.when(above, 1)).alias("above_threshold"),
    )
