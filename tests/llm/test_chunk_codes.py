"""What the memory of chunks keeps, and that it gives the same ids however texts are cut."""

from epitally.llm.chunk_codes import ChunkCodes, flat


def _codes(most=100):
    met = []

    def encode(new):
        met.extend(new)
        return flat([[ord(c) for c in chunk] for chunk in new])

    return ChunkCodes(encode, most), met


def test_chunks_that_came_again_are_kept_when_the_memory_is_full():
    codes, met = _codes(most=4)
    codes.texts([["the", "a"]])
    codes.texts([["the", "b", "c", "d"]])
    ids, begins = codes.texts([["the"], ["a", "the"]])
    assert met == ["the", "a", "b", "c", "d", "a"]
    assert bytes(ids.tolist()) == b"theathe" and begins.tolist() == [0, 3, 7]


def test_texts_cut_at_blanks():
    codes, met = _codes()
    ids, begins = codes.spaced(["ab c ab", None, "", "\u00e9 c"])
    assert "".join(map(chr, ids)) == "abcab\u00e9c" and begins.tolist() == [0, 5, 5, 5, 7]
    assert met == ["ab", "c", "", "\u00e9"]
    assert [x.tolist() for x in codes.spaced([None])] == [[], [0, 0]]
