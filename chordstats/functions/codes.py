"""Names, classes, class ids and gap digests as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch names by pitch class 0..11, flats for the black keys.
NOTE_NAMES = ["C", "Db", "D", "Eb", "E", "F", "Gb", "G", "Ab", "A", "Bb", "B"]

# Digest alphabet: the letter at 1-based position g stands for a gap of g semitones.
DIGEST_ALPHABET = "1234567890ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-._~"
MAX_GAP = len(DIGEST_ALPHABET)

# Largest valid pitch-class id: 11 bits, one per class 1..11 (class 0 is implied).
MAX_PCID = 2047


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shl(value, bits) -> Column:
    """value << bits with a column shift amount."""
    return F.call_function("shiftleft", value, bits)


def _shr(value, bits) -> Column:
    """value >> bits with a column shift amount."""
    return F.call_function("shiftright", value, bits)


def note_names(notes) -> Column:
    """Blank-joined names of a list of pitches: class name, then the octave n div 12 if n >= 12.

    60 is C5, 61 Db5, 11 is B and 12 is C1.
    """
    names = F.array(*[F.lit(n) for n in NOTE_NAMES])

    def name(n):
        suffix = F.when(n >= 12, F.floor(n / 12).cast("bigint").cast("string")).otherwise(F.lit(""))
        return F.concat(F.element_at(names, (F.pmod(n, F.lit(12)) + 1).cast("int")), suffix)

    return F.array_join(F.transform(_col(notes), name), " ")


def bass(notes) -> Column:
    """Lowest pitch of a voicing."""
    return F.array_min(_col(notes))


def shape(notes) -> Column:
    """Transposition-free shape: each pitch minus the lowest, in the given order, as bigint."""
    notes = _col(notes)
    low = F.array_min(notes).cast("bigint")
    return F.transform(notes, lambda n: n.cast("bigint") - low)


def pitch_classes(rel) -> Column:
    """Ascending distinct values of a shape modulo 12; starts with 0 for a shape."""
    return F.sort_array(F.array_distinct(F.transform(_col(rel), lambda x: F.pmod(x, F.lit(12)))))


def class_id(cls) -> Column:
    """11-bit class id of a pitch-class list: sum of 2^(11-c) over its classes c in 1..11.

    Class 0 adds nothing; a class outside 0..11 stops the job.
    """
    def bit(c):
        return (F.when(c == 0, F.lit(0))
                .when((c >= 1) & (c <= 11), _shl(F.lit(1), (F.lit(11) - c).cast("int")))
                .otherwise(F.raise_error(F.concat(F.lit("pitch class outside 0..11: "),
                                                  c.cast("string")))))
    return F.aggregate(F.array_distinct(_col(cls)), F.lit(0), lambda acc, c: acc.bitwiseOR(bit(c)))


def class_id_strict(cls) -> Column:
    """``class_id`` as smallint, asserting the 0..2047 range."""
    pcid = class_id(cls)
    return (F.when((pcid >= 0) & (pcid <= MAX_PCID), pcid)
            .otherwise(F.raise_error(F.lit("pcid outside 0..2047"))).cast("smallint"))


def classes_of_id(pcid) -> Column:
    """Pitch-class list of an 11-bit id: 0 followed by each c in 1..11 whose bit 2^(11-c) is set.

    Null for ids outside 0..2047.
    """
    pcid = _col(pcid).cast("bigint")
    classes = F.concat(
        F.array(F.lit(0).cast("bigint")),
        F.filter(F.sequence(F.lit(1).cast("bigint"), F.lit(11).cast("bigint")),
                 lambda i: _shl(F.lit(1).cast("bigint"), (F.lit(11) - i).cast("int"))
                 .bitwiseAND(pcid) != 0))
    return F.when((pcid >= 0) & (pcid <= MAX_PCID), classes)


def gaps(rel) -> Column:
    """Differences between neighbouring entries of a list; empty for fewer than two entries."""
    rel = _col(rel)
    n = F.size(rel)
    pairs = F.zip_with(F.slice(rel, 2, F.greatest(n - 1, F.lit(0))),
                       F.slice(rel, 1, F.greatest(n - 1, F.lit(0))),
                       lambda later, earlier: later - earlier)
    return F.when(n <= 1, F.array().cast("array<bigint>")).otherwise(pairs)


# Stand-in for the digest of a shape whose notes do not ascend; never a valid digest.
UNORDERED = "!"


def has_digest(rel) -> Column:
    """True if the alphabet has a letter for every gap: notes ascend, by at most 66 at a time."""
    return F.forall(gaps(rel), lambda d: (d > 0) & (d <= MAX_GAP))


def digest_unchecked(rel) -> Column:
    """``digest`` without the order check: shapes that would stop the job give ``UNORDERED``.

    Safe inside filters, which the optimizer may move below aggregates onto raw rows.
    """
    g = gaps(rel)
    letters = F.concat_ws("", F.transform(g, lambda d: F.substring(F.lit(DIGEST_ALPHABET), d.cast("int"), 1)))
    first_bad = F.get(F.filter(g, lambda d: (d <= 0) | (d > MAX_GAP)), F.lit(0))
    return (F.when(_col(rel).isNull() | (first_bad > MAX_GAP), F.lit(None).cast("string"))
            .when(first_bad <= 0, F.lit(UNORDERED))
            .otherwise(letters))


def check_digest(d) -> Column:
    """Stop the job on a digest of a shape whose notes do not ascend; pass others through."""
    d = _col(d)
    return F.when(d == UNORDERED,
                  F.raise_error(F.lit("notes must be in ascending order")).cast("string")).otherwise(d)


def digest(rel) -> Column:
    """Gap digest of a shape: one letter per neighbouring gap, the gap-th letter of the alphabet.

    A single note gives the empty text.  The first gap without a letter decides about the whole
    shape: above 66 it makes the digest null, zero or less (notes not ascending) stops the job.
    """
    return check_digest(digest_unchecked(rel))


def digest_readable(d) -> Column:
    """True if every character of the digest is one of the 66 letters (the empty text is readable)."""
    d = _col(d)
    return F.length(F.translate(d, DIGEST_ALPHABET, "")) == 0


def decode_digest(d, mode: str = "exact") -> Column:
    """Shape of a digest: starts at 0, each letter adds its 1-based alphabet position.

    ``mode="as_written"`` adds the position minus 2, so entries may fall or repeat.
    Null for unreadable or null digests.
    """
    if mode not in ("exact", "as_written"):
        raise ValueError("mode must be 'exact' or 'as_written'")
    offset = 0 if mode == "exact" else -2
    d = _col(d)
    letters = F.filter(F.split(d, ""), lambda c: c != "")
    steps = F.transform(letters, lambda c: (F.instr(F.lit(DIGEST_ALPHABET), c) + offset).cast("bigint"))
    start = F.array(F.lit(0).cast("bigint"))
    rel = F.aggregate(steps, start,
                      lambda acc, s: F.concat(acc, F.array(F.element_at(acc, -1) + s)))
    return F.when(d.isNotNull() & digest_readable(d), rel)


def playable(rel, span: int = 17) -> Column:
    """Two hands can play the list: every entry within span of the first or of the last entry.

    First and last are positions in the list, not its minimum and maximum.
    """
    rel = _col(rel)
    first = F.element_at(rel, 1)
    last = F.element_at(rel, -1)
    return F.forall(rel, lambda n: ((n >= first) & (n <= first + span)) | ((n >= last - span) & (n <= last)))


def melodic(rel, span: int = 17) -> Column:
    """A single melody note far above a left-hand chord.

    high = distinct entries above span; low_max = largest entry at most span (0 if none).
    Melodic iff high holds exactly one value and it exceeds low_max + 24.
    """
    rel = _col(rel)
    high = F.array_distinct(F.filter(rel, lambda x: x > span))
    low_max = F.coalesce(F.array_max(F.filter(rel, lambda x: x <= span)), F.lit(0))
    return (F.size(high) == 1) & (F.element_at(high, 1) > low_max + 24)


def checked_int(c) -> Column:
    """Narrow to int, stopping the job instead of wrapping when the value does not fit."""
    c = _col(c)
    return (F.when(c.isNull() | c.between(-2147483648, 2147483647), c)
            .otherwise(F.raise_error(F.lit("value outside the int range"))).cast("int"))


def array_key(a) -> Column:
    """Text key of a list, entries joined by '.', for display and stable tie-breaks."""
    return F.array_join(F.transform(_col(a), lambda x: x.cast("string")), ".")
