"""Packing of documents into token sequences with a controlled mixture of sources.

Every source is a queue of tokens, its documents one after the other.  Deficit round-robin
serves the queues: each round credits every source with its share of one window, and the
source sends as many tokens as its credit allows; fractions of a token are carried over to
later rounds.  So every window holds the target proportions, while sources last.  A source
with a very small share saves its credit over several windows and then sends a run of tokens.

How much each source has sent after any number of rounds follows from its credit alone.
The place of every token is therefore a sum over the sources, which each task works out
for its own documents; nothing has to be handed from one window or partition to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.session import ship_package, stage_table

CREDIT_BITS = 16  # credits count in fractions of a token of this many bits
SHORTEST_RUN = 32  # tokens; sources with a smaller share of a window save up for so many
PLACES_AT_ONCE = 1 << 21
ENCODED_BYTES = 1 << 23
JOINED_WORDS = 2048
# Letters, then perhaps ASCII punctuation.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-^`{-~]*)$"
WORD_END = "</w>"


class WordEncoder:
    """Token ids of texts, found once for each distinct word of a batch.

    White space always separates tokens of this kind of vocabulary, so a text's ids are
    those of its words in turn.  So does the step from letters to punctuation, which lets
    ``word``, ``Word`` and ``word,`` share their letters' ids.  Plain letters skip the
    tokenizer's normalisation and splitting, which would leave them as they are, and go
    through it many words at a time: each word's last token is marked as such.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in tokens.items() if token.endswith(WORD_END)]] = True
        self.end = end_id

    def _ids(self, tokenizer, strings: list[str]) -> list[np.ndarray]:
        found = []
        for at in range(0, len(strings), JOINED_WORDS):
            some = tokenizer.encode_batch_fast(strings[at : at + JOINED_WORDS], add_special_tokens=False)
            found += [np.array(e.ids, dtype=np.uint32) for e in some]
        return found

    def _parts(self, letters: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of an empty part, of all words of plain letters and of all other parts, and the number of each."""
        joined = [" ".join(letters[at : at + JOINED_WORDS]) for at in range(0, len(letters), JOINED_WORDS)]
        plain = [self._ids(self.letters, [text])[0] for text in joined]
        plain = np.concatenate([np.array([], dtype=np.uint32), *plain])
        lengths = np.diff(np.flatnonzero(self.ends_word[plain]), prepend=-1)
        rest = self._ids(self.tokenizer, other)
        counts = np.concatenate([[0], lengths, [len(ids) for ids in rest]])
        return np.concatenate([plain, *rest]), counts.astype(np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the end id after each, and the bounds of every text in them."""
        split = pc.ascii_split_whitespace(column.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        plain = pc.extract_regex(words.dictionary, PLAIN_WORD)
        letters = pc.utf8_lower(pc.struct_field(plain, "letters")).dictionary_encode()
        other = pc.coalesce(pc.struct_field(plain, "marks"), words.dictionary).dictionary_encode()
        ids, lengths = self._parts(letters.dictionary.to_pylist(), other.dictionary.to_pylist())
        parts = np.stack(
            [
                pc.add(letters.indices, 1).fill_null(0).to_numpy(zero_copy_only=False),
                other.indices.to_numpy() + 1 + len(letters.dictionary),
            ],
            axis=1,
        )
        order, bounds = words.indices.to_numpy(), split.offsets.to_numpy()
        del split, words, plain, letters, other
        sent = np.concatenate([[0], np.cumsum(lengths[parts].sum(axis=1)[order])])
        ends = sent[bounds[1:] - bounds[0]]
        del sent
        known = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(ids))
        flat = known.take(pa.array(parts[order].ravel())).flatten().to_numpy()
        return np.insert(flat, ends, self.end), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, shared by its tasks."""
    return WordEncoder(tokenizer_file, end_id)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Token ids (16 bits each, enough for vocabularies of up to 65,536) and each document's place in its task's queue."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        part = TaskContext.get().partitionId()
        sent: dict[str, int] = {}
        for batch in batches:
            for chunk in texts.chunks(batch.column("text"), limit=ENCODED_BYTES):
                pa.default_memory_pool().release_unused()
                rows = batch.slice(chunk.first, len(chunk))
                ids, bounds = encoder.encode(rows.column("text"))
                tokens, ahead = np.diff(bounds), []
                for source, count in zip(rows.column("source").to_pylist(), tokens.tolist(), strict=True):
                    ahead.append(sent.get(source, 0))
                    sent[source] = ahead[-1] + count
                places = pa.py_buffer((2 * bounds).astype(np.int32))
                small = pa.Array.from_buffers(
                    pa.binary(), len(rows), [None, places, pa.py_buffer(ids.astype(np.uint16))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"), rows.column("source"), pa.array([part] * len(rows), pa.int32()),
                        pa.array(ahead, pa.int64()), pa.array(tokens), small,
                    ],
                    names=["doc_id", "source", "part", "ahead", "tokens", "ids"],
                )

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, part int, ahead long, tokens long, ids binary")


class RoundRobin:
    """Places of tokens when queues of given lengths are served by credit."""

    def __init__(self, lengths: np.ndarray, weights: np.ndarray, window: int) -> None:
        self.lengths = lengths.astype(np.int64)
        share = weights / weights.sum() * window * (1 << CREDIT_BITS)
        self.credit = np.maximum(1, np.rint(share)).astype(np.int64)
        self.run = np.where(self.credit < SHORTEST_RUN << CREDIT_BITS, SHORTEST_RUN, 1)
        self.last = self.round_of(np.arange(len(lengths)), self.lengths - 1) + 1

    def sent(self, source: np.ndarray | slice, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a source may have sent after a number of rounds."""
        return (rounds * self.credit[source] >> CREDIT_BITS) // self.run[source] * self.run[source]

    def round_of(self, source: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round in which a source sends its token of this number."""
        run = self.run[source]
        return (((token // run + 1) * run << CREDIT_BITS) - 1) // self.credit[source]

    def pieces(self, source: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each stretch of tokens sends, round by round: its row, the round, and the tokens from and to.

        Sources that save up have a piece per run, however many rounds lie between.
        """
        run, saves = self.run[source], self.run[source] > 1
        low = np.where(saves, begin // run, self.round_of(source, begin))
        high = np.where(saves, (end - 1) // run, self.round_of(source, end - 1))
        many = high - low + 1
        row = np.repeat(np.arange(len(source)), many)
        nth = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        a = np.maximum(begin[row], np.where(saves[row], nth * run[row], self.sent(source[row], nth)))
        b = np.minimum(end[row], np.where(saves[row], (nth + 1) * run[row], self.sent(source[row], nth + 1)))
        row, nth, a, b = (x[a < b] for x in (row, nth, a, b))
        return row, np.where(saves[row], self.round_of(source[row], a), nth), a, b

    def place(self, source: np.ndarray, token: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """How many tokens of all sources are sent before this one."""
        every, step = np.arange(len(self.lengths)), max(1, PLACES_AT_ONCE // len(self.lengths))
        out = np.empty(len(source), dtype=np.int64)
        for at in range(0, len(source), step):
            own = source[at : at + step]
            passed = np.minimum(rounds[at : at + step, None] + (every < own[:, None]), self.last)
            others = np.minimum(self.lengths, self.sent(slice(None), passed))
            out[at : at + step] = others.sum(axis=1) - others[np.arange(len(own)), own]
        return out + token


def sequence_starts(total: int, window: int) -> tuple[int, np.ndarray]:
    """Number of full windows, and the starts of the shorter sequences that hold the rest.

    These have powers of two as lengths, so that none needs padding.
    """
    full, rest = divmod(total, window)
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return full, full * window + np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def pack(
    docs: DataFrame, tokenizer_file: str, weights: dict[str, float] | None = None, window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of documents in packed sequences.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: tokens ``start`` to
    ``start + length`` of the document stand at ``offset`` of the sequence; ``ids`` holds them as
    little-endian 32-bit numbers.  Every token, and the ``end_id`` after each document, lies in
    exactly one piece, and sequences have no gaps.  ``weights`` sets the target
    proportions of the sources; by default each has its share of all tokens, so that all
    last to the end.  Null texts are empty, null sources one source with an empty name.
    """
    rows = stage_table(tokenized(docs, tokenizer_file, end_id), "tokens")
    held = rows.groupBy("source", "part").agg(F.sum("tokens").alias("held"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("source", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))
    totals = {r["source"]: r["n"] for r in held.groupBy("source").agg(F.sum("held").alias("n")).collect()}
    names = sorted(totals)
    lengths = np.array([totals[n] for n in names], dtype=np.int64)
    wanted = lengths if weights is None else np.array([weights.get(n, 0) for n in names])
    queues = RoundRobin(lengths, wanted if wanted.sum() else np.ones(len(names)), window) if names else None
    full, tail = sequence_starts(int(lengths.sum()), window)
    number = {name: i for i, name in enumerate(names)}

    def sequence_of(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        late = np.searchsorted(tail, place, side="right") - 1
        whole = place < full * window
        sequence = np.where(whole, place // window, full + late)
        start = np.where(whole, place // window * window, tail[late])
        end = np.where(whole, start + window, tail[np.minimum(late + 1, len(tail) - 1)])
        return sequence, start, end

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                source = np.array([number[s] for s in part.column("source").to_pylist()])
                tokens = part.column("tokens").to_numpy()
                begin = part.column("first").to_numpy() + part.column("ahead").to_numpy()
                row, rounds, a, b = queues.pieces(source, begin, begin + tokens)
                place = queues.place(source[row], a, rounds)
                found = []
                while len(row):
                    sequence, start, end = sequence_of(place)
                    length = np.minimum(b - a, end - place)
                    found.append((row, a - begin[row], length, sequence, place - start))
                    more = a + length < b
                    row, a, b, place = row[more], (a + length)[more], b[more], (place + length)[more]
                row, start, length, sequence, offset = (np.concatenate(x) for x in zip(*found, strict=True))
                ids = [np.frombuffer(x, dtype=np.uint16).astype(np.uint32) for x in part.column("ids").to_pylist()]
                pieces = [ids[r][s : s + n].tobytes() for r, s, n in zip(row, start, length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                        pa.array(tokens[row]), pa.array(sequence), pa.array(offset), pa.array(pieces, pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return rows.join(first, ["source", "part"]).mapInArrow(
        cut,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
