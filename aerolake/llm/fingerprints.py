"""Document fingerprints by Order MinHash, from built-in functions only.

A text is a sequence of k-mers of ``WINDOW`` pieces, where a piece is up to ``PIECE_CHARS`` characters of a
word.  Each k-mer is numbered by how often it occurred before, so repeats are elements of their own.  One
hash orders these elements and deals them into ``PARTS`` parts, each of which stands for an order of its own.
The ``TUPLE`` smallest elements of a part, *in the order they have in the text*, are hashed to one field of the
fingerprint.  Texts agree on a field when they share these elements in the same order, so moving
passages about lowers the likeness as well as replacing them, as it does for the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_CHARS = 4
WINDOW = 4
PARTS = 64
TUPLE = 2

_PIECE = rf"[^\x20\x09-\x0D]{{1,{PIECE_CHARS}}}"
# An element is one long: its hash above, its place in the text below, so that sorting keeps ties in text order.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_PART_SHIFT = 64 - (PARTS - 1).bit_length()
_FIELD = 6  # two hex digits for the part, four for its elements


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _hash_of(element: Column) -> Column:
    return element.bitwiseAND(F.lit(~_PLACE))


def _part_of(element: Column) -> Column:
    return F.shiftrightunsigned(element, _PART_SHIFT)


def _elements(pieces: Column) -> Column:
    """One element per k-mer; a text with fewer than ``WINDOW`` pieces is a single k-mer."""
    starts = F.slice(pieces, 1, F.greatest(F.size(pieces) - (WINDOW - 1), F.lit(1)))
    return F.transform(starts, lambda piece, i: _hash_of(F.xxhash64(piece, *[F.get(pieces, i + k) for k in range(1, WINDOW)]))
                       .bitwiseOR(i.cast("long").bitwiseAND(F.lit(_PLACE))))


def _smallest(ordered: Column) -> Column:
    """The ``TUPLE`` smallest elements of every part of a sorted array."""
    return F.filter(ordered, lambda x, i: (i < TUPLE) | (_part_of(F.get(ordered, i - TUPLE)) != _part_of(x)))


def _numbered(repeats: Column) -> Column:
    """Give the repeats of a k-mer (sorted, the first occurrence left out) hashes by their number.

    Each entry first points at its neighbour on the left with the same hash, or at itself; following the
    pointers of pointers leads all of them to the first of their run in a logarithmic number of steps.
    """
    same = lambda x, i: (i > 0) & (_hash_of(F.get(repeats, i - 1)) == _hash_of(x))
    near = F.transform(repeats, lambda x, i: F.when(same(x, i), i - 1).otherwise(i))
    steps = F.sequence(F.lit(1), F.ceil(F.log2(F.size(repeats) + 1)).cast("int"))
    first = F.aggregate(steps, near, lambda at, _: F.transform(at, lambda i: F.get(at, i)))
    return _let(first, lambda first: F.transform(repeats, lambda x, i: _hash_of(F.xxhash64(_hash_of(x), i - F.get(first, i)))
                                                 .bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))))


def _selected(ordered: Column) -> Column:
    """The smallest numbered elements of every part, sorted."""
    again = F.filter(ordered, lambda x, i: (i > 0) & (_hash_of(F.get(ordered, i - 1)) == _hash_of(x)))

    def merged(again: Column) -> Column:
        once = F.filter(ordered, lambda x, i: (i == 0) | (_hash_of(F.get(ordered, i - 1)) != _hash_of(x)))
        return F.when(F.size(again) == 0, _smallest(ordered)).otherwise(
            _let(F.array_sort(F.concat(_let(once, _smallest), _numbered(again))), _smallest))

    return _let(again, merged)


def _fields(chosen: Column) -> Column:
    """One field per part that has elements: the part's number and the hash of its elements in text order."""
    def field(x: Column, i: Column) -> Column:
        rest = [F.get(chosen, i + k) for k in range(1, TUPLE)]
        members = F.array(x, *[F.when(_part_of(y) == _part_of(x), y) for y in rest])
        in_text = F.array_sort(F.transform(F.array_compact(members), lambda y: F.struct(
            y.bitwiseAND(F.lit(_PLACE)).alias("place"), _hash_of(y).alias("hash"))))
        return F.when((i == 0) | (_part_of(F.get(chosen, i - 1)) != _part_of(x)), F.concat(
            F.lpad(F.hex(_part_of(x)), 2, "0"), F.right(F.lpad(F.hex(F.xxhash64(in_text["hash"])), 16, "0"), F.lit(4))))

    return F.array_join(F.transform(chosen, field), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: one field of six hex digits for each part that has elements.

    Equal texts have equal fingerprints, and white space does not count.  A null, empty or blank text has
    the empty fingerprint.  A text with few k-mers has fewer fields.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    return F.lower(_let(pieces, lambda pieces: F.when(F.size(pieces) == 0, F.lit("")).otherwise(
        _let(F.array_sort(_elements(pieces)), lambda ordered: _let(_selected(ordered), _fields)))))


def likeness(a: Column, b: Column) -> Column:
    """The share of fields on which two fingerprints agree, of those that either has: 0 to 1.

    Two empty fingerprints are alike (1); an empty one and another are not (0).
    """
    fields = lambda f, size: F.regexp_extract_all(f, F.lit(f"(.{{{size}}}).{{{_FIELD - size}}}"), F.lit(1))
    both = F.size(F.array_intersect(fields(a, _FIELD), fields(b, _FIELD)))
    either = F.size(F.array_union(fields(a, 2), fields(b, 2)))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)
