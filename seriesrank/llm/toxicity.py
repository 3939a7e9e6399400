"""Score documents for toxicity with two Kneser-Ney models of how words are spelt.

One model learns the words of toxic documents, the other those of ordinary ones.
Both predict each byte of a word from up to four bytes before it, so a rare or new
form of an insult is still known by its stem. Where a model has seen little, it backs off to
shorter contexts, and in the end to byte pairs counted over both kinds of documents
together, so that what neither has seen favours neither.

A document's score rests on the likelihood ratio of its different words, each
taken as toxic in one case out of ``1 / TOXIC_SHARE``, divided by their number. No
single word can add more than ``MOST_EVIDENCE``. The value that parts the two kinds
best is found with models that have not seen a quarter of the labelled documents;
the final models learn from all of them.

Scale notes. The models are fitted on at most ``sample`` documents of each kind,
so their tables are bounded; every other document is scored in the pass that reads it,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx

SAMPLE = 20_000
DISCOUNT = 0.75
SHARED, LONGEST = 2, 5
TOXIC_SHARE = 0.01
MOST_EVIDENCE = 4.0
FEWEST_WORDS = 10
CALIBRATED = 4
TOXIC_FROM = 0.7

_SPACE = 32
LETTERS = tx.ALPHANUMERIC.copy()
LETTERS[48:58] = False


class Table(NamedTuple):
    """Numbers by sorted key."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each wanted key and whether it is there; 0 if not."""
        if not self.keys.size:
            return np.zeros(wanted.size), np.zeros(wanted.size, bool)
        at = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
        known = self.keys[at] == wanted
        return np.where(known, self.values[at], 0.0), known


class Spelling(NamedTuple):
    """Log-likelihood ratios of known byte strings, and of their contexts when the next byte is new."""

    known: dict[int, Table]
    contexts: dict[int, Table]


class Scale(NamedTuple):
    """The document value that parts toxic from ordinary texts, and the distance that counts."""

    middle: float
    width: float


class Vocabulary(NamedTuple):
    """Different words of several texts, and the pairs of a text and a word that it holds."""

    grams: np.ndarray
    gram_words: np.ndarray
    n_words: int
    pair_texts: np.ndarray
    pair_words: np.ndarray


def _last_bytes(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * length) - 1)


def _spelt(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and the space after them with up to four bytes before it, as one number."""
    lengths = ends - starts + 2
    first = np.concatenate([[0], np.cumsum(lengths)])
    word = np.repeat(np.arange(starts.size), lengths)
    place = np.arange(first[-1]) - first[:-1][word]
    inside = (place > 0) & (place < lengths[word] - 1)
    letters = np.full(first[-1], _SPACE, np.uint64)
    letters[inside] = low[(starts[word] + place - 1)[inside]]
    grams = letters.copy()
    for back in range(1, LONGEST):
        far = place >= back
        grams[far] |= letters[np.flatnonzero(far) - back] << np.uint64(8 * back)
    return grams[place > 0], word[place > 0]


def vocabulary(column: pa.Array) -> Vocabulary:
    """The different words of each text in lower case, without numbers."""
    data, offsets = tx.text_bytes(column)
    low = tx.LOWER[data]
    words = tx.find_words(low, offsets, LETTERS)
    _, at, word = np.unique(words.keys, return_index=True, return_inverse=True)
    texts = np.repeat(np.arange(len(column)), np.diff(words.first))
    pairs = np.unique(texts * max(at.size, 1) + word)
    return Vocabulary(*_spelt(low, words.starts[at], words.ends[at]), at.size, pairs // max(at.size, 1), pairs % max(at.size, 1))


def _shorter(grams: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes with the number of different bytes before them; at a word's start, their own number."""
    if length == LONGEST:
        return grams, counts
    short, at = np.unique(_last_bytes(grams, length), return_inverse=True)
    own = np.bincount(at, counts)
    longer = np.unique(_last_bytes(grams, length + 1))
    before = np.bincount(np.searchsorted(short, _last_bytes(longer, length)), minlength=short.size)
    top = short >> np.uint64(8 * (length - 1))
    return short, np.where((top == _SPACE) | (top == 0), own, before)


def _smoothed(
    grams: np.ndarray, counts: np.ndarray, length: int, wanted: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, Table]:
    """Probability of each wanted string's last byte, and the share that each context leaves to shorter ones."""
    keys, numbers = _shorter(grams, counts, length)
    contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
    total = np.bincount(at, numbers, minlength=contexts.size)
    left = DISCOUNT * np.bincount(at, minlength=contexts.size) / np.maximum(total, 1)
    context = wanted >> np.uint64(8)
    sums, seen = Table(contexts, total).find(context)
    rest, _ = Table(contexts, left).find(context)
    own, _ = Table(keys, numbers).find(wanted)
    found = np.maximum(own - DISCOUNT, 0) / np.maximum(sums, 1) + rest * shorter
    return np.where(seen, found, shorter), Table(contexts, np.log(left))


def fit_spelling(grams: np.ndarray, counts: np.ndarray) -> Spelling:
    """Compare both models on all strings seen; ``counts`` holds ordinary and toxic numbers of the sorted ``grams``."""
    both = counts.sum(axis=0)
    wanted, shared = np.zeros(1, np.uint64), np.full(1, 1 / 256)
    for length in range(1, SHARED + 1):
        longer = np.unique(_last_bytes(grams, length))
        before = shared[np.searchsorted(wanted, _last_bytes(longer, length - 1))]
        wanted, shared = longer, _smoothed(grams, both, length, longer, before)[0]
    chances = [shared, shared]
    known, contexts = {}, {}
    for length in range(SHARED + 1, LONGEST + 1):
        longer = np.unique(_last_bytes(grams, length))
        at = np.searchsorted(wanted, _last_bytes(longer, length - 1))
        left = []
        for kind, number in enumerate(counts):
            held = number > 0
            chances[kind], rest = _smoothed(grams[held], number[held], length, longer, chances[kind][at])
            left.append(rest)
        wanted = longer
        known[length] = Table(longer, np.log(chances[1] / chances[0]).astype(np.float32))
        every = np.unique(longer >> np.uint64(8))
        contexts[length] = Table(every, (left[1].find(every)[0] - left[0].find(every)[0]).astype(np.float32))
    return Spelling(known, contexts)


def _string_ratios(grams: np.ndarray, model: Spelling) -> np.ndarray:
    ratios = np.zeros(grams.size)
    open_ = np.arange(grams.size)
    for length in range(LONGEST, SHARED, -1):
        wanted = _last_bytes(grams[open_], length)
        value, known = model.known[length].find(wanted)
        ratios[open_] += np.where(known, value, model.contexts[length].find(wanted >> np.uint64(8))[0])
        open_ = open_[~known]
    return ratios


def text_values(column: pa.Array, model: Spelling) -> np.ndarray:
    """For each text, the mean log-likelihood ratio of its different words; 0 without words."""
    words = vocabulary(column)
    ratio = np.bincount(words.gram_words, _string_ratios(words.grams, model), minlength=words.n_words)
    evidence = np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratio, MOST_EVIDENCE)))
    total = np.bincount(words.pair_texts, evidence[words.pair_words], minlength=len(column))
    return total / (np.bincount(words.pair_texts, minlength=len(column)) + FEWEST_WORDS)


def fit_scale(values: np.ndarray, toxic: np.ndarray) -> Scale:
    """The value with the best balance of precision and recall as the middle."""
    order = np.argsort(-values, kind="stable")
    values, toxic = values[order], toxic[order]
    caught = np.cumsum(toxic)
    balance = 2 * caught / (np.arange(1, toxic.size + 1) + toxic.sum())
    last = np.append(values[1:] != values[:-1], True)
    best = int(np.argmax(np.where(last, balance, -1)))
    middle = (values[best] + values[min(best + 1, values.size - 1)]) / 2
    return Scale(float(middle), max(float(values[toxic].mean() - values[~toxic].mean()) / 4, 1e-6))


def scores(values: np.ndarray, scale: Scale) -> np.ndarray:
    """Values from 0 to 1; the middle of the scale gets ``TOXIC_FROM``."""
    return 1 / (1 + (1 - TOXIC_FROM) / TOXIC_FROM * np.exp(np.clip((scale.middle - values) / scale.width, -500, 500)))


def _count_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.text_slices(batches):
        words = vocabulary(batch.column("text"))
        kinds = batch.column("kind").to_numpy()
        for kind in np.unique(kinds):
            holders = np.bincount(words.pair_words[kinds[words.pair_texts] == kind], minlength=words.n_words)
            grams, at = np.unique(words.grams, return_inverse=True)
            numbers = np.bincount(at, holders[words.gram_words], minlength=grams.size).astype(np.int64)
            held = numbers > 0
            columns = [grams[held].astype(np.int64), np.full(held.sum(), kind, np.int32), numbers[held]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["gram", "kind", "n"])


def choose_examples(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts of at most ``sample`` labelled documents of each kind, chosen by a checksum of their ids."""
    place = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("example_id"), (F.col("toxic") > 0).alias("toxic"), place.alias("place")
    )
    kinds = [known.where(F.col("toxic") == kind).orderBy("place", "example_id").limit(sample) for kind in (False, True)]
    chosen = F.broadcast(kinds[0].union(kinds[1]))
    texts = docs.select("doc_id", "text").where("text is not null")
    calibrates = F.pmod("place", F.lit(CALIBRATED)) == 0
    kind = F.col("toxic").cast("int") + F.when(calibrates, 2).otherwise(0)
    return texts.join(chosen, F.col("doc_id") == F.col("example_id")).select("text", kind.alias("kind"))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Spelling, Scale] | None:
    """Fit both models and the scale; None when the labels (``doc_id, toxic``) name no text of one kind."""
    examples = choose_examples(docs, labels, sample)
    table = examples.mapInArrow(_count_strings, "gram long, kind int, n long").groupBy("gram", "kind").agg(F.sum("n")).toArrow()
    grams, kinds, numbers = (column.to_numpy() for column in table.columns)
    strings, at = np.unique(grams.astype(np.uint64), return_inverse=True)
    counts = np.zeros((4, strings.size))
    counts[kinds, at] = numbers
    learnt, every = counts[:2], counts[:2] + counts[2:]
    if not every.any(axis=1).all():
        return None
    split = counts.any(axis=1).all()
    seen = learnt.any(axis=0) if split else every.any(axis=0)
    first = fit_spelling(strings[seen], (learnt if split else every)[:, seen])

    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches):
            value = pa.array(text_values(batch.column("text"), first))
            yield pa.record_batch([value, batch.column("kind")], names=["value", "kind"])

    judged = examples.where("kind >= 2") if split else examples
    found = judged.mapInArrow(values, "value double, kind int").toArrow()
    return fit_spelling(strings, every), fit_scale(found["value"].to_numpy(), found["kind"].to_numpy() % 2 == 1)


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row ``doc_id, score, predicted`` for each document; ``score`` is higher the likelier it is toxic.

    ``labels`` (``doc_id, toxic``) marks documents to learn from; labels without a
    document and null labels are left aside. A null or empty text has the score of
    a text without evidence. If the labels show only one kind, all scores are 0.
    Rows that share an id are scored each by its own text, other columns are left aside, and an empty
    table gives an empty result.
    """
    trained = train(docs, labels, sample)
    if trained is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model, scale = trained

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches):
            score = scores(text_values(batch.column("text"), model), scale)
            columns = [batch.column("doc_id"), pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))]
            yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, predicted int")
