"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the chance of each letter after the letters before
it. Long contexts are interpolated with shorter ones, and shorter ones count in
how many contexts a letter appears, not how often. A model is stored as sorted
arrays of n-gram hashes with their log-probabilities and back-off weights. A
text gets the language whose model needs the fewest bits per letter; it is
rejected if even that is more than texts of the language need, by a limit
calibrated on texts the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm import textscan
from tunestar.llm.columns import col

ORDER = 4
UNKNOWN = "und"
# Labelled texts that each language is learned from, at most about this many.
SAMPLE = 400
# A text counts as a language's if it needs at most this much more per letter
# than the calibration text of that language that needs the most.
SLACK = 1.15
# Short texts vary more: a text of n letters may need this / sqrt(n) bits above the limit.
SPREAD = 12.0
# Letters after which evidence for one language is taken as full.
ENOUGH = 20

_SLICE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of texts as code points, and the offsets of each text.

    Other characters between letters become one space. Every text that has
    letters begins with spaces enough for a full context and ends with one.
    """
    plain = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    plain = pc.utf8_trim(pc.replace_substring_regex(plain, r"[^\p{L}\p{M}]+", " "), " ")
    filled = pc.binary_length(plain).to_numpy() > 0
    pad = pa.array([" " * (ORDER - 1), ""], pa.large_string())
    end = pa.array([" ", ""], pa.large_string())
    empty = pa.array((~filled).astype(np.int8))
    plain = pc.binary_join_element_wise(pad.take(empty), plain, end.take(empty), pa.scalar("", pa.large_string()))
    data, _ = textscan.flat_bytes(plain)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    return codes, np.concatenate([[0], np.cumsum(pc.utf8_length(plain).to_numpy())])


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` code points that end at each position (wrong before ``order``)."""
    out = np.zeros(len(codes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for back in range(order - 1, -1, -1):
            out *= _FACTOR
            out[back:] += codes[:len(codes) - back].astype(np.uint64) + np.uint64(1)
    return out


def _scored(offsets: np.ndarray) -> np.ndarray:
    """Positions that are scored: all but the spaces before a text."""
    take = np.ones(offsets[-1], dtype=bool)
    begins = offsets[:-1][np.diff(offsets) > 0]
    for k in range(ORDER - 1):
        take[begins + k] = False
    return np.flatnonzero(take)


@dataclass
class Model:
    """Sorted n-gram hashes per order, with log-probability and back-off weight of each."""

    keys: list[np.ndarray]
    logs: list[np.ndarray]
    backs: list[np.ndarray]
    unseen: float

    def log_probability(self, grams: list[np.ndarray]) -> np.ndarray:
        """Log2-probability of letters, given the hashes of the n-grams that end there, by order."""
        out = np.full(len(grams[0]), self.unseen)
        for order in range(ORDER):
            at, fits = _find(self.keys[order], grams[order])
            out = np.where(fits, self.logs[order][at], out)
            if order + 1 < ORDER:
                # going on to a longer context costs its back-off weight where it finds nothing
                context = self.contexts(grams, order + 1)
                at, known = _find(self.keys[order], context)
                out = out + np.where(known, self.backs[order][at], 0.0)
        return out

    @staticmethod
    def contexts(grams: list[np.ndarray], order: int) -> np.ndarray:
        """Hashes of the ``order`` letters before the last one."""
        return grams[ORDER + order - 1]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _grams(codes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Hashes of n-grams that end at positions (orders 1 up), then of their contexts (1 up)."""
    runs = [_hashes(codes, n) for n in range(1, ORDER + 1)]
    return [r[at] for r in runs] + [r[at - 1] for r in runs[:-1]]


def learn(codes: np.ndarray, offsets: np.ndarray) -> Model:
    """Estimate an interpolated Kneser-Ney model from letters."""
    at = _scored(offsets)
    grams = _grams(codes, at)
    top, first, counts = np.unique(grams[ORDER - 1], return_index=True, return_counts=True)
    keys, logs, backs = [None] * ORDER, [None] * ORDER, [None] * ORDER
    # rows: distinct n-grams of one order, with the hashes of all their suffixes
    rows = [g[first] for g in grams]
    levels = [(top, rows, counts)]
    for order in range(ORDER - 1, 0, -1):
        _, rows, _ = levels[-1]
        shorter, first, kinds = np.unique(rows[order - 1], return_index=True, return_counts=True)
        levels.append((shorter, [r[first] for r in rows], kinds))
    levels.reverse()
    letters = len(levels[0][0]) + 1
    lower = np.full(1, 1.0 / letters)
    for order, (own, rows, count) in enumerate(levels):
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        if order == 0:
            total, kinds = count.sum(), len(own)
            weight = discount * kinds / total
            chance = (count - discount) / total + weight * lower
            unseen = float(np.log2(weight / letters))
        else:
            context = rows[ORDER + order - 1]
            seen, inverse = np.unique(context, return_inverse=True)
            total = np.bincount(inverse, weights=count)
            weight = discount * np.bincount(inverse) / total
            at, _ = _find(keys[order - 1], rows[order - 1])
            chance = (count - discount) / total[inverse] + weight[inverse] * np.exp2(logs[order - 1][at])
            backs[order - 1] = np.zeros(len(keys[order - 1]))
            at, known = _find(keys[order - 1], seen)
            backs[order - 1][at[known]] = np.log2(weight[known])
        keys[order], logs[order] = own, np.log2(chance)
    backs[-1] = np.zeros(0)
    return Model(keys, logs, backs, unseen)


@dataclass
class Identifier:
    """Models by language, and the most bits per letter that each accepts."""

    languages: list[str]
    models: list[Model]
    limits: np.ndarray

    def bits_per_letter(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Parts of a batch: cross-entropy by text and language, and letters by text."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        for first, last in textscan.parts(sizes):
            yield from self._bits(texts[first:last])

    def _bits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes, offsets = _letters(texts)
        first = 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE, side="right")) - 1)
            sums = np.zeros((last - first, len(self.models)))
            letters = np.maximum(np.diff(offsets[first:last + 1]) - ORDER + 1, 0)
            # a text longer than a slice is scored in pieces that overlap by a context
            stop = offsets[last]
            for begin in range(int(offsets[first]), int(stop), _SLICE):
                lead = 0 if begin == offsets[first] else ORDER
                piece = codes[begin - lead:min(stop, begin + _SLICE)]
                if last - first > 1 or not lead:
                    at = _scored(np.clip(offsets[first:last + 1] - begin, 0, len(piece)))
                else:
                    at = np.arange(lead, len(piece))
                if not len(at):
                    continue
                gram = _hashes(piece, ORDER)[at]
                _, where, inverse = np.unique(gram, return_index=True, return_inverse=True)
                grams = _grams(piece, at[where])
                owner = np.searchsorted(offsets[first:last + 1] - begin + lead, at, side="right") - 1
                for k, model in enumerate(self.models):
                    sums[:, k] += np.bincount(owner, weights=model.log_probability(grams)[inverse], minlength=last - first)
            yield -sums / np.maximum(letters, 1)[:, None], letters
            first = last

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language, confidence and whether the text is rejected."""
        names, scores, rejected = [], [], []
        if not self.models:
            names = [UNKNOWN] * len(texts)
            scores, rejected = [np.zeros(len(texts))], [np.ones(len(texts), dtype=bool)]
        for bits, letters in self.bits_per_letter(texts) if self.models else ():
            best = bits.argmin(axis=1)
            rows = np.arange(len(best))
            least = bits[rows, best]
            weight = np.minimum(letters, ENOUGH)[:, None]
            share = 1 / np.exp2((least[:, None] - bits) * weight).sum(axis=1)
            none = letters == 0
            names += [UNKNOWN if n else self.languages[b] for n, b in zip(none.tolist(), best.tolist())]
            scores.append(np.where(none, 0.0, share))
            rejected.append(none | (least > self.limits[best] + SPREAD / np.sqrt(np.maximum(letters, 1))))
        flat = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), flat(scores, pa.float64()), flat(rejected, pa.bool_())],
            ["language", "score", "rejected"])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        sample: int = SAMPLE) -> Identifier:
    """Learn one model per label from about ``sample`` texts each, chosen by a hash of their id.

    One text in five calibrates the limit for rejection instead. Rows without a
    label or a text are left out. Without any labelled text, every text is ``und``.
    """
    rows = labelled.select(col(id_col).alias("id"), col(text_col).alias("text"), col(label_col).alias("label"))
    rows = rows.where("label is not null and text is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().toLocalIterator()}
    if not sizes:
        return Identifier([], [], np.zeros(0))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1.0, sample / n) * (1 << 30)))])
    chosen = rows.where(place < shares[F.col("label")]).orderBy("label", "id").toArrow()
    names, models, limits = [], [], []
    for name in sorted(sizes):
        texts = chosen.filter(pc.equal(chosen["label"], name))["text"].combine_chunks()
        held = np.arange(len(texts)) % 5 == 4
        codes, offsets = _letters(texts.filter(pa.array(~held)))
        if not offsets[-1]:
            continue
        model = learn(codes, offsets)
        check = texts.filter(pa.array(held)) if held.any() else texts
        alone = Identifier([name], [model], np.zeros(1))
        needs = np.concatenate([b[n > 0, 0] for b, n in alone.bits_per_letter(check)] + [np.zeros(0)])
        names.append(name)
        models.append(model)
        limits.append(needs.max() * SLACK if len(needs) else np.inf)
    return Identifier(names, models, np.array(limits))


def identify(identifier: Identifier, text: Column) -> Column:
    """Language of a text: ``language``, ``score`` from 0 to 1, and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    """
    shared = SparkContext.getOrCreate().broadcast(identifier)

    @F.arrow_udf("language string, score double, rejected boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    # else a filter on the result would predict every text twice
    return predicted.asNondeterministic()(text)
