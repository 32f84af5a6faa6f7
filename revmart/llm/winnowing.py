"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of five words has a polynomial hash, the one that rolls from a run to the next
by dropping a word and adding one.  Of each four neighbouring runs the smallest hash is chosen, the
rightmost one among equals, and kept with its place.  So two texts that share at least
``RUN + WINDOW - 1`` = 8 words in a row always share a hash, and its places say where.

Words are what white space separates; letters of scripts that are written without spaces (Thai, Lao,
kana, Han) are words of their own.  A text of fewer than five words has one hash, that of all its words.
A null, empty or blank text has an empty fingerprint.  Texts of any length are fingerprinted whole, and
equal texts get equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 5
WINDOW = 4
WORD = r"[^\x20\x09-\x0D]+"
#: Letters of scripts that are written without spaces.
UNSPACED = r"[\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]"
HASH_BITS = 31
BASE = 1_664_525_021
#: A chosen hash stands above this many bits, which hold its place counted down from the greatest.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _widened(values: Column, width: int, joined: Callable[[Column, Column, int], Column]) -> Column:
    """Of every place, joined over width neighbouring values from there on.

    joined(left, right, n) joins what stands for some values with what stands for the next n.  The values
    covered double with each pass over the array, so the cost grows with the logarithm of the width.  Places
    near the end reach beyond it and get null for what is missing.
    """
    if width == 1:
        return values
    half = width // 2

    def twice(part: Column) -> Column:
        return F.zip_with(part, F.slice(part, half + 1, F.size(part)), lambda left, right: joined(left, right, half))

    doubled = _bound(_widened(values, half, joined), twice)
    if width % 2 == 0:
        return doubled
    return F.zip_with(doubled, F.slice(values, width, F.size(values)), lambda left, right: joined(left, right, 1))


def _words(text: Column) -> Column:
    # The lengths rule out most texts before the costly search: such a letter takes three bytes.
    holds = (F.octet_length(text) > F.length(text) + 1) & text.rlike(UNSPACED)
    spaced = F.when(holds, F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.regexp_extract_all(F.coalesce(spaced, F.lit("")), F.lit(WORD), F.lit(0))


def fingerprint(text: Column, run: int = RUN, window: int = WINDOW) -> Column:
    """The chosen hashes of a text in the order of their places, as an array of packed numbers."""

    def rolled(left: Column, right: Column, n: int) -> Column:
        return (left * pow(BASE, n, 1 << HASH_BITS) + right).bitwiseAND((1 << HASH_BITS) - 1)

    def windows(width: int, joined: Callable[[Column, Column, int], Column]) -> Callable[[Column], Column]:
        """Joins the values of every window that lies inside an array; a shorter array is one window."""
        return lambda values: F.slice(_widened(values, width, joined), 1, F.greatest(F.size(values) - width + 1, F.lit(1)))

    word_hashes = F.transform(_words(text), lambda word: F.hash(word).bitwiseAND(0x3FFFFFFF).cast("long"))
    short = lambda values: (F.size(values) > 0) & (F.size(values) < run)
    filled = _bound(word_hashes, lambda values: F.when(short(values), F.concat(values, F.array_repeat(F.lit(0).cast("long"), run - F.size(values)))).otherwise(values))
    hashes = _bound(filled, windows(run, rolled))
    packed = F.transform(hashes, lambda value, place: F.shiftleft(value, PLACE_BITS) + (F.lit(LAST_PLACE) - place))
    return F.array_distinct(_bound(packed, windows(window, lambda left, right, _: F.least(left, right))))


def places(print_: Column) -> Column:
    """The chosen hashes with the places of their first words: an array of (hash, place)."""
    place = lambda packed: (F.lit(LAST_PLACE) - packed.bitwiseAND(LAST_PLACE)).cast("int")
    return F.transform(print_, lambda packed: F.struct(F.shiftright(packed, PLACE_BITS).alias("hash"), place(packed).alias("place")))


def as_text(print_: Column) -> Column:
    """A fingerprint as text: ``place:hash`` for each chosen hash, separated by spaces."""
    return F.array_join(F.transform(places(print_), lambda p: F.concat(p["place"].cast("string"), F.lit(":"), F.lower(F.hex(p["hash"])))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, from 0 to 1; 1 if both are empty."""
    hashes = lambda print_: F.array_distinct(F.transform(print_, lambda packed: F.shiftright(packed, PLACE_BITS)))

    def share(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["one"], sets["other"]))
        union = F.size(sets["one"]) + F.size(sets["other"]) - common
        return F.when(union == 0, F.lit(1.0)).otherwise(common / union)

    return _bound(F.struct(hashes(one).alias("one"), hashes(other).alias("other")), share)
