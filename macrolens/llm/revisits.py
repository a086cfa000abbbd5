"""Bodies for web captures that only say "not modified".

An archive stores an unchanged page once; later visits leave a short record with
status 304.  Such a revisit belongs to the latest earlier full response of the
same address, provided that their validators agree.  Its headers update those of
the stored response, but for the ones that describe the body or the connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a revisit may not change.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """An address without scheme, ``www.``, default port, fragment and final slash; the host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"(?s)#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1), r"/$", ""))


def _header(headers: str, name: str) -> Column:
    return F.expr(f"try_element_at(filter({headers}, x -> lower(x.name) = '{name}'), 1).value")


def latest_earlier(records: DataFrame) -> DataFrame:
    """For each revisit the latest full response before it: ``record_id, response_id``.

    Works on addresses, times and ids only.  Within a day a running maximum finds
    the response; the days' own maxima are carried on, so an address that is
    visited very often is spread over its days.
    """
    at = F.unix_micros("date")
    slim = records.select("record_id", "revisit", canonical_url(F.col("url")).alias("place"), at.alias("at"), F.to_date("date").alias("day"))
    slim = slim.where("place is not null and at is not null").withColumn("response", F.expr("if(revisit, null, struct(at, record_id))"))
    days = slim.groupBy("place", "day").agg(F.max("response").alias("newest"))
    before = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("place", "day", F.max("newest").over(before).alias("carried"))
    earlier = Window.partitionBy("place", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = slim.withColumn("same_day", F.max("response").over(earlier)).where("revisit").join(days, ["place", "day"], "left")
    return found.select("record_id", F.coalesce("same_day.record_id", "carried.record_id").alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete all revisits: ``record_id, response_id, outcome, headers, body``.

    ``records`` has ``record_id, url, date, status, headers, body``; ``headers``
    is a list of ``name, value``.  Status 304 marks a revisit and 200 with a body
    a full response; other records play no part.  Outcomes:

    * ``resolved``: entity tags agree or, without one in the revisit, dates of modification;
    * ``changed``: they differ;
    * ``unverified``: there is nothing to compare;
    * ``missing``: there is no earlier response, address or date.

    Only resolved revisits get a body; the others keep their own headers.  Of
    responses at one instant the one with the largest ``record_id`` counts.
    Repeated records count once.
    """
    records = records.where("status = 304 or (status = 200 and body is not null)").withColumn("revisit", F.col("status") == 304)
    visits = records.where("revisit").select("record_id", F.coalesce("headers", F.expr("cast(array() as array<struct<name:string,value:string>>)")).alias("sent")).dropDuplicates(["record_id"])
    pages = records.where("not revisit").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body").dropDuplicates(["response_id"])
    links = latest_earlier(records.drop("body", "headers")).dropDuplicates(["record_id"])
    joined = visits.join(links, "record_id", "left").join(pages, "response_id", "left")
    tag, modified = _header("sent", "etag"), _header("sent", "last-modified")
    weak = lambda c: F.regexp_replace(c, "^W/", "")
    agree = F.when(tag.isNotNull(), weak(tag) == weak(_header("stored", "etag"))).otherwise(modified == _header("stored", "last-modified"))
    outcome = F.when(F.col("body").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unverified")
    kept = ", ".join(f"'{x}'" for x in KEPT_HEADERS)
    merged = F.expr(f"""
        concat(filter(coalesce(stored, array()), s -> lower(s.name) in ({kept}) or not exists(sent, x -> lower(x.name) = lower(s.name))),
               filter(sent, x -> lower(x.name) not in ({kept})))""")
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "response_id", "outcome", F.when(resolved, merged).otherwise(F.col("sent")).alias("headers"), F.when(resolved, F.col("body")).alias("body")
    )
