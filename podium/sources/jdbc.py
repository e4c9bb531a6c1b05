"""Reading a query result from a relational database over JDBC.

Contest data often lives in two operational databases (events, accounts).
``jdbc_query`` reads one query's rows as a DataFrame with a UTC session and a
statement timeout, optionally split into parallel range reads on a numeric or
date column so a large table is not pulled through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    *,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
    timeout_seconds: int = 0,
    search_path: str | None = None,
    utc_session: bool = True,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for one query.

    The session is set to UTC and, when given, to a search path before reading.
    ``timeout_seconds`` bounds each statement (0 means no limit). With a
    partition column and bounds the query is read as ``num_partitions`` ranges.
    """
    query = query.strip().rstrip(";").strip()
    if not query:
        raise ValueError("query is empty")
    init = []
    if utc_session:
        init.append("SET TIME ZONE 'UTC'")
    if search_path:
        init.append(f"SET search_path TO {search_path}")
    options = {"url": url, "fetchsize": str(fetch_size), "queryTimeout": str(int(timeout_seconds))}
    if init:
        options["sessionInitStatement"] = "; ".join(init)
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        # Range reads need a table expression rather than the query option.
        options.update({
            "dbtable": f"({query}) AS contest_query",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    else:
        options["query"] = query
    return options


def jdbc_query(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """The rows of ``query`` on the database at ``url``; see ``jdbc_options`` for settings."""
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()
