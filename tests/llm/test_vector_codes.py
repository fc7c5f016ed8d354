"""Vector compression against a plain version of the same rounds."""

import random
from math import floor, inf, nan

from cohortlens.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, row string, at int, position int"


def frame(spark, vectors):
    """Vectors with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "r", 1, 2) for i, v in vectors], SCHEMA)


def plain_codes(vectors, parts, entries, rounds):
    """(vec_id, code, error) of every vector, and the codebooks; plain loops over integers."""
    whole = [(i, [floor(1024 * x) for x in v]) for i, v in sorted(vectors)]
    width = len(whole[0][1]) // parts
    pieces = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in whole]
    books = [[cut[p] for _, cut in pieces[:entries]] for p in range(parts)]

    def nearest(p, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), n) for n, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = [[nearest(p, cut[p])[1] for p in range(parts)] for _, cut in pieces]
        for p in range(parts):
            for n in range(len(books[p])):
                members = [cut[p] for (_, cut), code in zip(pieces, found) if code[p] == n]
                if members:
                    books[p][n] = [sum(column) // len(members) for column in zip(*members)]
    result = []
    for i, cut in pieces:
        best = [nearest(p, cut[p]) for p in range(parts)]
        result.append((i, [n for _, n in best], sum(d for d, _ in best)))
    return result, books


def rows(found):
    return sorted((r["row"]["vec_id"], r["code"], r["error"]) for r in found.codes.collect())


def test_codes_equal_plain_rounds(spark):
    draw = random.Random(5)
    # Quarters are exact as floats; few values make ties, a third of the vectors are equal.
    vectors = [(i, [draw.randrange(-9, 9) / 4 for _ in range(8)]) for i in range(120)]
    vectors += [(i, [0.25] * 8) for i in range(120, 180)]
    found = compress_vectors(frame(spark, vectors), parts=4, entries=16, rounds=3)
    expected, books = plain_codes(vectors, 4, 16, 3)
    assert rows(found) == expected
    assert found.codebooks.tolist() == books


def test_vectors_without_a_sound_value_take_no_part(spark):
    sound = [(5, [1.0, 2.0, 3.0, 4.0]), (7, [2.0, 2.0, 2.0, 2.0]), (9, [-0.5, 0.0, 0.1, 3e5])]
    odd = [(1, None), (2, []), (3, [1.0, None, 1.0, 1.0]), (4, [nan, 0.0, 0.0, 0.0]), (6, [inf, 0.0, 0.0, 0.0]), (8, [1.0])]
    assert rows(compress_vectors(frame(spark, sound + odd))) == plain_codes(sound, 4, 256, 4)[0]


def test_huge_components_repeats_and_empty_tables(spark):
    huge = [(1, [3e38, -3e38]), (1, [3e38, -3e38]), (2, [0.0, 0.0]), (None, [1.0, 1.0])]
    found = compress_vectors(frame(spark, huge), parts=1, entries=1, rounds=0)
    errors = sorted(r["error"] for r in found.codes.collect())
    assert errors[:2] == [0, 0] and 2**59 < errors[2] <= errors[3] < 2**63
    assert compress_vectors(frame(spark, huge[:0])).codes.count() == 0
    # Three components in two parts: the last part is filled up with a zero.
    assert compress_vectors(frame(spark, [(1, [1.0, 1.0, 1.0])]), parts=2).codebooks.tolist() == [[[1024, 1024]], [[1024, 0]]]
