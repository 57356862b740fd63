"""Published tables are deleted only by the process that made them."""

import pytest

from rostra.storage import discard, path_exists, publish


def test_only_published_tables_can_be_discarded(spark, tmp_path):
    table, path = publish(spark.range(5), spark, "numbers")
    assert table.count() == 5
    discard(spark, path)
    assert not path_exists(spark, path)
    for other in (path, str(tmp_path)):
        with pytest.raises(ValueError):
            discard(spark, other)
    assert tmp_path.exists()
