import pytest

from bookwarden.llm import tables
from tests.support import to_multiset


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("bitmap_words", [1, 1_000])
def test_exclude_keys_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(tables, "_MOST_BITMAP_WORDS", bitmap_words)
    filtered_df = tables.exclude_keys(
        spark.range(3_000), spark.range(0, 3_000, 3), "id"
    )
    assert sorted(to_multiset(filtered_df).elements()) == [
        (key,) for key in range(3_000) if key % 3
    ]
