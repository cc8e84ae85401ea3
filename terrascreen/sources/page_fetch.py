"""Fetch paged search results through a caller's function and land every page once.

The pages of a request come one after the other, since each answer says whether there is another. All requests are
fetched side by side, page by page. Every round of pages is stored before the next one is asked for, and pages that are
stored already are not asked for, so a run that was stopped goes on where it ended when it is started again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Takes the requests' rows with the ``page`` to fetch, and returns ``request_id, page, http_status, body``.
Fetch = Callable[[DataFrame], DataFrame]
LANDED = "request_id string, http_status int, body string, records long, records_so_far long, more boolean, fetched_at timestamp"
_ANSWER = "request_id string, page int, http_status int, body string"


def fetch_by_call(make_fetch: Callable[[], Callable[[dict, int], tuple[int, str | None]]], tasks: int = 8) -> Fetch:
    """A fetch function that calls the service once for each page, from ``tasks`` tasks at a time.

    ``make_fetch`` runs in each task and returns a function of (request, page) that gives the HTTP status and the body,
    so that a task can keep a connection open. A page whose call raises is left out, and the next run asks for it again.
    """
    def call(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = make_fetch()
        for part in parts:
            answers = []
            for request in part.to_dict("records"):
                page = int(request.pop("page"))
                try:
                    status, body = fetch(request, page)
                except Exception:  # whatever went wrong, the page stays due
                    continue
                answers.append((request["request_id"], page, status, body))
            yield pd.DataFrame(answers, columns=["request_id", "page", "http_status", "body"])

    return lambda asked: asked.repartition(tasks, "request_id").mapInPandas(call, _ANSWER)


def _judged(answers: DataFrame) -> DataFrame:
    """Answers with their number of records, the running sum from ``before``, and whether there is a next page."""
    read = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<count:long,results:array<string>>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    answers = answers.withColumn("_read", F.when(F.col("http_status") == 200, read))
    answers = answers.withColumn("_read", F.when(F.size("_read") == 1, F.col("_read")[0]))
    records = F.coalesce(F.size(F.col("_read.results")), F.lit(0)).cast("long")
    answers = answers.withColumn("records", records).withColumn("records_so_far", F.col("before") + F.col("records"))
    more = (F.col("records") > 0) & (F.col("_read.count") > F.col("records_so_far"))
    return answers.withColumn("more", F.coalesce(more, F.lit(False))).drop("_read", "before")


def fetch_pages(requests: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    """Fetch all result pages of ``requests`` into the table at ``path`` and return that table.

    ``requests`` has ``request_id``, ``county_id`` and whatever ``fetch`` needs. Those with a blank county are never sent. A request's next page is
    asked for if the last answer has status 200 and JSON with a non-empty ``results`` list, and its ``count`` is above
    the records received so far. Columns: ``request_id, page, http_status, body`` (the answer unchanged), ``records`` (in
    its list), ``records_so_far, more, fetched_at``.

    Starting again with the same ``path`` resumes a stopped run. Only what was under way when it stopped, at most a page
    for each request, is asked for twice.
    """
    spark = requests.sparkSession
    sent = requests.where(F.trim("county_id") != "").dropDuplicates(["request_id"])
    due, page = sent.select("request_id", F.lit(0).cast("long").alias("before")), 1
    while True:
        folder = f"{path.rstrip('/')}/page={page}"
        landed = _landed(spark, folder)
        if landed is not None:
            due = due.join(landed, "request_id", "left_anti")
        if not due.isEmpty():
            answers = fetch(sent.join(due.select("request_id"), "request_id", "left_semi").withColumn("page", F.lit(page)))
            answers = _judged(answers.select("request_id", "http_status", "body").join(due, "request_id"))
            answers.withColumn("fetched_at", F.current_timestamp()).write.mode("append").parquet(folder)
        landed = _landed(spark, folder)
        due = landed.where("more").select("request_id", F.col("records_so_far").alias("before")) if landed is not None else None
        if due is None or due.isEmpty():
            break
        page += 1
    return spark.read.schema(f"{LANDED}, page int").parquet(path)


def _landed(spark, folder: str) -> DataFrame | None:
    """The stored answers of one page number, if any."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    exists = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    return spark.read.schema(LANDED).parquet(folder) if exists else None
