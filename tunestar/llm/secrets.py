"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are found by patterns. Other secrets are found by the Shannon
entropy of their characters: a window slides along every long run of key-like
characters, and the counts of its characters are kept up to date as one enters
and one leaves. A run whose densest window is above the threshold of its
character class is a secret, unless the allow-list knows it as harmless.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import col


@dataclass(frozen=True)
class Form:
    """A known form: its pattern, and the group and length that a match must reach."""

    kind: str
    pattern: str
    group: int
    shortest: int


FORMS = (
    Form("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"[0-9a-f]+", 0, 32),
)

SPANS = "array<struct<start: int, kind_order: int, end: int, kind: string, text: string>>"

WINDOW = 20
# Characters by which a long run is cut, at least a window's.
PIECE = 64
# Code of the character that stands for a count of nothing.
ZERO = 48
RUN = Form("entropy", r"[A-Za-z0-9+/_=-]{20,}", 0, WINDOW)
# Character classes and the bits per character above which a window of 20 looks random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9+/_=-]+$", 3.7))
# Runs that are no secrets: words, numbers, and words or numbers joined by signs.
ALLOWED = (r"^[A-Za-z]+$", r"^[0-9]+$", r"^(?:[A-Za-z]++|[0-9]++)(?:[-_/=+]++(?:[A-Za-z]++|[0-9]++))*+[-_/=+]*+$")

# A change of case inside a word that does not begin a part of several letters.
MIXED = r"[a-z][A-Z](?![a-z]{2})|[A-Z]{2}[a-z]|[A-Z][a-z][A-Z]"


def _matches(text: Column, form: Form, order: int, shortcut: str) -> Column:
    """Spans of a pattern's matches: the pieces between them give the positions."""
    pieces = F.split(text, form.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group))
    steps = F.zip_with(F.slice(pieces, F.lit(1), F.size(whole)), F.zip_with(whole, judged, lambda w, j: F.struct(
        w.alias("text"), F.length(w).alias("long"), (F.length(j) >= form.shortest).alias("fits"))),
        lambda p, m: F.struct(F.length(p).alias("gap"), m.alias("m")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        stop = begin + x["m"]["long"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), stop.alias("end"),
                        F.lit(form.kind).alias("kind"), x["m"]["text"].alias("text"))
        return F.struct(stop.alias("at"), F.when(x["m"]["fits"], F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    found = F.aggregate(steps, start, step, lambda s: s["out"])
    return F.when(text.rlike(shortcut), found).otherwise(F.array().cast(SPANS))


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of an ASCII run; null if it is shorter.

    Long runs are cut into pieces that overlap by a window less one character, so
    every window lies in one piece and the work grows with the run's length.
    """
    pieces = F.regexp_extract_all(run, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    following = F.concat(F.slice(pieces, F.lit(2), F.size(pieces)), F.array(F.lit("")))
    overlapping = F.zip_with(pieces, following, lambda piece, more: F.concat(piece, F.substring(more, 1, window - 1)))
    return F.when(F.length(run) >= window, F.array_max(F.transform(overlapping, lambda piece: _piece_entropy(piece, window))))


def _piece_entropy(piece: Column, window: int) -> Column:
    """The same for a short run. ``counts`` holds one character for each ASCII code, which stands for its count."""
    code = lambda text, at: F.ascii(F.substring(text, at, F.lit(1)))
    # each character, and the one that leaves the window as it enters
    moves = F.transform(F.sequence(F.lit(1), F.length(piece)), lambda k: F.struct(
        code(piece, k).alias("new"), F.when(k > window, code(piece, k - window)).alias("gone")))
    # n log n of every count a window can have, and the change when it grows by one
    weights = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    growth = F.array(*[F.lit(b - a) for a, b in zip(weights, weights[1:])])
    count = lambda counts, char: code(counts, char + 1) - ZERO
    put = lambda counts, char, n: F.overlay(counts, F.char(n + ZERO), char + 1, F.lit(1))

    def step(state: Column, move: Column) -> Column:
        gone, new = move["gone"], move["new"]
        old = count(state["counts"], gone)
        left = F.when(gone.isNotNull(), F.struct(
            put(state["counts"], gone, old - 1).alias("counts"), (state["load"] - F.element_at(growth, old)).alias("load"),
            F.least(state["least"], state["load"]).alias("least"))).otherwise(state)
        # an array of one element, so that what is left is worked out once
        return F.transform(F.array(left), lambda rest: F.struct(
            put(rest["counts"], new, count(rest["counts"], new) + 1).alias("counts"),
            (rest["load"] + F.element_at(growth, count(rest["counts"], new) + 1)).alias("load"), rest["least"].alias("least")))[0]

    start = F.struct(F.lit(chr(ZERO) * 128).alias("counts"), F.lit(0.0).alias("load"), F.lit(float("inf")).alias("least"))
    best = F.aggregate(moves, start, step,
                       lambda s: math.log2(window) - F.least(s["least"], s["load"]) / window)
    return F.when(F.length(piece) >= window, best)


def _looks_random(run: Column) -> Column:
    allowed = run.rlike("|".join(ALLOWED)) & ~run.rlike(MIXED)
    threshold = F.coalesce(*[F.when(run.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    return F.when(~allowed, window_entropy(run) >= threshold).otherwise(False)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms in a text, by start and then form."""
    assign, access, hexes = FORMS
    return F.array_sort(F.concat(_matches(text, assign, 0, assign.pattern),
                                 _matches(text, access, 1, r"AKIA[A-Z0-9]{12}"),
                                 _matches(text, hexes, 2, r"[0-9a-f]{32}")))


def random_strings(text: Column) -> Column:
    """Spans of runs that look random."""
    return F.filter(_matches(text, RUN, 3, r"[A-Za-z0-9+/_=-]{20}"), lambda s: _looks_random(s["text"]))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` (known forms) and ``random`` (other strings that look random) to documents.

    Both are arrays of ``start``, ``end`` (in characters, end exclusive), ``kind``
    and ``text``, and replace columns of those names. A null text has none.
    """
    text = F.coalesce(col(text_col), F.lit(""))
    return docs.withColumns({"secrets": known_secrets(text), "random": random_strings(text)})
