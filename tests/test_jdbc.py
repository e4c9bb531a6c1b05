"""JDBC reader options; no database is contacted here."""

import pytest

from podium.sources.jdbc import jdbc_options


def test_single_connection_query():
    opts = jdbc_options("jdbc:postgresql://db/contest", "SELECT 1;  ", timeout_seconds=30, search_path="game")
    assert opts["query"] == "SELECT 1"
    assert opts["queryTimeout"] == "30"
    assert opts["sessionInitStatement"] == "SET TIME ZONE 'UTC'; SET search_path TO game"
    assert "dbtable" not in opts


def test_range_reads_use_a_table_expression():
    opts = jdbc_options("jdbc:x", "select id from users", partition_column="id", lower_bound=0, upper_bound=100,
                        num_partitions=4)
    assert opts["dbtable"] == "(select id from users) AS contest_query" and "query" not in opts
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("0", "100", "4")


def test_incomplete_partitioning_is_rejected():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "select 1", partition_column="id")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", " ; ")
