import tracemalloc

from stockroom.llm import bpe


def test_the_table_of_characters_is_made_in_little_memory():
    tracemalloc.start()
    try:
        kinds = bpe._character_kinds.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
    assert [kinds[ord(c)] for c in "aЖ版7 \n!"] == [1, 1, 1, 2, 3, 3, 0]
