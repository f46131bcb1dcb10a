import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from maltlake.errors import LakeError
from maltlake.operators.mappings import join_mappings
from tests.support import local, table


def stored(lake, column):
    """Return the stored mapping rows for ``column`` in file order."""
    return [
        tuple(row.values())
        for row in pq.read_table(local(lake.mappings.path(column))).to_pylist()
    ]


def write_mapping_file(lake, column, data):
    local(lake.mappings.root).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(data), local(lake.mappings.path(column)))


def test_join_mappings_rejects_missing_join_key_column(spark):
    mapping_df = table(spark, "city string, city_norm string", [])
    with pytest.raises(LakeError, match=r"\['city'\]"):
        join_mappings(table(spark, "name string", []), {"city": mapping_df})
