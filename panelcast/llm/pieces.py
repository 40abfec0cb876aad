"""SentencePiece encoding and decoding with a BPE model, by suffix-array matching.

The distinct text segments of a batch are joined and their suffixes sorted.  A binary search for
every piece of the vocabulary finds all its occurrences as one range of that order.  Each occurrence
is an edge from its first to behind its last character; edges are taken by position and relaxed.

BPE has no path cost to minimize.  An edge extends the encoding that ends where it starts only if
merging would leave the two pieces next to each other as they are.  Exactly one edge into each
position does, so what the relaxation finds is what merging in order of score gives.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm import text
from panelcast.llm.memo import Memo
from panelcast.llm.store import prepare

CHUNK_BYTES, NEW_BYTES, CACHE_BITS = 1 << 19, 1 << 19, 20
BLANK = "▁"
NEVER = np.iinfo(np.int64).max
_workers = {}


class Vocabulary:
    """The pieces of a BPE model with byte fallback, and how merging builds them.

    Nodes are pieces in order of score, single characters first; ``born`` is the step of the merge
    that makes a node (-1 for characters), ``left`` and ``right`` are the nodes that it joins."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        names = {i: model.id_to_piece(i) for i in ids}
        self.bytes_at = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (len(names[i]) > 1, -model.get_score(i)))
        self.ids = np.array(plain, np.int32)
        self.names = [names[i] for i in plain]
        node = {name: k for k, name in enumerate(self.names)}
        if any(c not in node for name in self.names for c in name):
            raise ValueError("a character of some piece has no piece of its own")
        self.born = np.array([k if len(name) > 1 else -1 for k, name in enumerate(self.names)])
        self.left, self.right = np.arange(len(node)), np.arange(len(node))
        pairs = {}
        for k, name in enumerate(self.names):
            for cut in range(1, len(name)):
                a, b = node.get(name[:cut]), node.get(name[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = k
            if len(name) > 1:
                halves = _merged(name, node)
                if len(halves) == 2:
                    self.left[k], self.right[k] = halves
                else:  # merging never makes this piece
                    self.born[k] = NEVER
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.bytes_of = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                         else name.replace(BLANK, " ").encode() for i, name in names.items()]

    def text(self, ids: np.ndarray) -> str:
        """The text of one document's ids, without the blank that encoding puts before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of nodes ``a`` and ``b`` leaves just these two.

        Goes back in time along the boundary: the later of the two nodes there is undone, until
        only characters are left.  If a merge across the boundary was possible while both existed,
        and came before the merges that used them up, the nodes do not stay apart."""
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        end_a, end_b = np.full(len(a), NEVER), np.full(len(b), NEVER)
        while len(rows):
            key = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            step = np.where(self.pairs[at] == key, self.joined[at], NEVER)
            crossed = (step < end_a) & (step <= end_b) & (step < NEVER)  # of equal merges the left one comes first
            apart[rows[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            undo_a = born_a > born_b
            end_a, end_b = np.where(undo_a, born_a, end_a), np.where(undo_a, end_b, born_b)
            go_on = ~crossed & (np.maximum(born_a, born_b) >= 0)
            a, b = np.where(undo_a, self.right[a], a)[go_on], np.where(undo_a, b, self.left[b])[go_on]
            rows, end_a, end_b = rows[go_on], end_a[go_on], end_b[go_on]
        return apart


def _merged(name: str, node: dict[str, int]) -> list[int]:
    """The two nodes that the last merge joins when ``name`` is put together from characters; more
    if merging gets stuck before."""
    parts = list(name)
    while len(parts) > 2:
        step, k = min((node.get(a + b, NEVER), k) for k, (a, b) in enumerate(itertools.pairwise(parts)))
        if step == NEVER:
            break
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return [node[x] for x in parts]


class Encoder:
    """Ids of text segments by suffix-array matching."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        usable = np.flatnonzero(vocabulary.born < NEVER)
        symbols = sorted({c for name in vocabulary.names for c in name})
        self.points = np.array([ord(c) for c in symbols], np.uint32)
        self.node_of = np.array([vocabulary.names.index(c) for c in symbols])
        self.lengths = np.array([len(vocabulary.names[k]) for k in usable])
        self.nodes, self.depth = usable, int(self.lengths.max())
        index = {c: k + 2 for k, c in enumerate(symbols)}
        self.patterns = np.zeros((len(usable), self.depth), np.int64)
        for row, k in enumerate(usable):
            self.patterns[row, : self.lengths[row]] = [index[c] for c in vocabulary.names[k]]
        self.seen = np.full(1 << CACHE_BITS, -1)
        self.answers = np.zeros(1 << CACHE_BITS, bool)

    def __call__(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the segments and how many each has; takes about ``NEW_BYTES`` at a time."""
        run = np.cumsum([len(x) for x in segments]) // NEW_BYTES
        cuts = np.flatnonzero(np.diff(run, prepend=-1, append=run[-1] + 1)).tolist()
        found = [self._encoded(segments[a:b]) for a, b in itertools.pairwise(cuts)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _encoded(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"\0".join([*segments, b""]).decode().replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(codes == 0)  # a NUL is never part of a segment of more than itself
        if len(ends) > len(segments):
            ends = np.cumsum([len(x.decode()) + 1 for x in segments]) - 1
        at = np.minimum(np.searchsorted(self.points, codes), len(self.points) - 1)
        known = self.points[at] == codes
        symbols = np.where(known, at + 2, 1)  # 1: no piece has it
        symbols[ends] = 0
        starts, pieces = self._edges(symbols)
        other = np.flatnonzero(symbols == 1)
        last = self._relax(symbols, ends, np.concatenate([starts, other.astype(np.int32)]),
                           np.concatenate([pieces, np.full(len(other), -1, np.int32)]))
        return self._ids(codes, ends, last)

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece occurs: first characters and rows of the pattern table."""
        rank, width = symbols, 1
        while width < self.depth:
            step = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), np.int64)])
            rank, width = np.unique(rank * (int(rank.max()) + 1) + step, return_inverse=True)[1], width * 2
        order = np.argsort(rank, kind="stable")
        padded = np.concatenate([symbols, np.zeros(self.depth, np.int64)])
        low, high = self._search(padded, order, False), self._search(padded, order, True)
        return order[text.ranges(low, high - low)].astype(np.int32), np.repeat(np.arange(len(low), dtype=np.int32), high - low)

    def _search(self, padded: np.ndarray, order: np.ndarray, behind: bool) -> np.ndarray:
        """The first suffix in order that is not before each piece, or ``behind`` all that start so."""
        low, high = np.zeros(len(self.patterns), np.int64), np.full(len(self.patterns), len(order))
        rows = np.arange(len(self.patterns))
        inside = np.arange(self.depth) < self.lengths[:, None]
        while (low < high).any():
            middle = (low + high) // 2
            suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(self.depth)]
            differs = (suffix != self.patterns) & inside
            first = differs.argmax(axis=1)
            before = np.where(differs[rows, first], suffix[rows, first] < self.patterns[rows, first], behind) & (low < high)
            low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(high, middle))
        return low

    def _relax(self, symbols, ends, starts, pieces) -> tuple[np.ndarray, np.ndarray]:
        """The node that ends at each position, and where it starts.  Takes the edges of all
        segments by how far from the segment's start they end."""
        firsts = np.concatenate([[0], ends[:-1] + 1])
        origin = np.repeat(firsts, ends - firsts + 1)
        length = np.where(pieces < 0, 1, self.lengths[pieces])
        node = np.where(pieces < 0, -1, self.nodes[pieces])
        place = starts + length - origin[starts]
        order = np.argsort(place, kind="stable")
        starts, node, stops = starts[order], node[order], (starts + length)[order]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(place))])
        last, back = np.full(len(symbols), -1), np.zeros(len(symbols), np.int64)
        for a, b in zip(cuts[1:-1], cuts[2:], strict=True):
            begin, own = starts[a:b], node[a:b]
            before = np.where(begin == origin[begin], -1, last[begin])
            free = (before < 0) | (own < 0)  # at a segment's start, or beside a character without a piece
            free[~free] = self._apart(before[~free], own[~free])
            last[stops[a:b][free]], back[stops[a:b][free]] = own[free], begin[free]
        return last, back

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``stays_apart`` with a memory of fixed size."""
        key = a << 32 | b
        slot = (text.mix(key.view(np.uint64)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        found, new = self.answers[slot], np.flatnonzero(self.seen[slot] != key)
        if len(new):
            unique, at, inverse = np.unique(key[new], return_index=True, return_inverse=True)
            answers = self.vocabulary.stays_apart(a[new][at], b[new][at])
            found[new] = answers[inverse]
            own = slot[new][at]
            self.answers[own] = answers
            self.seen[own] = unique
            self.answers[own] = np.where(self.seen[own] == unique, answers, self.answers[own])
        return found

    def _ids(self, codes, ends, path) -> tuple[np.ndarray, np.ndarray]:
        """Ids along the paths that end at the segments' ends."""
        last, back = path
        firsts = np.concatenate([[0], ends[:-1] + 1])
        used, at, first = np.zeros(len(codes), bool), ends, firsts
        while len(at):
            go_on = at > first
            at, first = at[go_on], first[go_on]
            used[at] = True
            at = back[at]
        stops = np.flatnonzero(used)
        node = last[stops]
        ids, counts = self.vocabulary.ids[node], np.ones(len(stops), np.int64)
        odd = np.flatnonzero(node < 0)
        if len(odd):
            raw = [chr(c).encode() for c in codes[stops[odd] - 1].tolist()]
            counts[odd] = [len(x) for x in raw]
            ids = np.repeat(ids, counts)
            ids[text.ranges((np.cumsum(counts) - counts)[odd], counts[odd])] = self.vocabulary.bytes_at[np.frombuffer(b"".join(raw), np.uint8)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(stops, np.append(firsts, len(codes)), "right")])


def _segments(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text parts that no piece reaches across: blanks with what follows them, and control characters."""
    blank, control = data == 32, data < 32
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (blank[1:] & ~blank[:-1] & (data[:-1] != 0x81)) | control[1:] | control[:-1]  # 0x81 may end a literal U+2581
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def load(spark: SparkSession, model_file: str):
    """The vocabulary of a SentencePiece BPE model, broadcast to all tasks."""
    prepare(spark)
    return spark.sparkContext.broadcast(Vocabulary(model_file))


def encode(docs: DataFrame, vocabulary, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of whole texts in a column ``ids_col`` and, in a column restored,
    whether decoding them gives the text back (a literal U+2581 comes back as a blank).

    Null and empty texts have no ids.  Equals the library's own encoding for models that neither
    normalize text nor drop blanks and whose pieces hold no control characters."""

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def ids_of(texts: pa.Array) -> pa.Array:
        own = vocabulary.value
        if own not in _workers:
            _workers.clear()  # a worker outlives the job that loaded an earlier vocabulary
            _workers[own] = Memo(Encoder(own))
        texts = texts.fill_null("")
        marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        parts, ends, restored = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for first, bounds, data in text.chunks(marked, CHUNK_BYTES):
            starts, stops = _segments(bounds, data) if len(data) else (np.zeros(0, np.int64),) * 2
            ids, counts = _workers[own].encode(data, starts, stops)
            cuts = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
            restored += [own.text(ids[a:b]) == texts[first + k].as_py() for k, (a, b) in enumerate(itertools.pairwise(cuts.tolist()))]
            parts.append(ids)
            ends.append(ends[-1][-1] + cuts[1:])
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(parts)))
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

    found = docs.withColumn("_found", ids_of(text_col))
    return found.withColumns({ids_col: F.col("_found.ids"), "restored": F.col("_found.restored")}).drop("_found")


def decode(docs: DataFrame, vocabulary, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of their piece ids in a column ``text_col``; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return pa.array([vocabulary.value.text(x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())

    return docs.withColumn(text_col, text_of(ids_col))
