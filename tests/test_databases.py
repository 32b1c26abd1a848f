import re
from dataclasses import replace

import pytest

from reelmill.schema import CATEGORY
from reelmill.sinks.wide_column import CassandraStore
from tests.support import at, rows_of


def test_cassandra_ddl_creates_keyspace_and_table_per_topic(spark):
    keyspace_ddl, table_ddl = CassandraStore(spark, "ring").create_sql(CATEGORY)
    assert keyspace_ddl.startswith("CREATE NAMESPACE IF NOT EXISTS ring.category_ks ")
    assert table_ddl == (
        "CREATE TABLE IF NOT EXISTS ring.category_ks.category_table (uuid string,"
        " category_id bigint, name string, last_update timestamp, partition_no bigint,"
        " msg_offset bigint) USING cassandra PARTITIONED BY (uuid)"
    )
