"""SentencePiece encoding and decoding of whole texts for merge-type (BPE) vocabularies.

A text is cut where no vocabulary piece can reach across: before white space
and around characters that occur only alone. Every distinct cut is merged once
per task from a score-ordered agenda of adjacent symbol pairs; texts are then
put together from those results. Within each Arrow batch the sentencepiece
library encodes the distinct cuts too, which must come out alike, and decodes
the whole texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import distinct, run_hashes, slices, text_bytes
from contrail.session import ship_code

#: Bytes of text encoded at once; its ids take many times that as Python lists.
SLICE = 1 << 20
_SPACE = "▁"
_BYTE_VALUE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


class Encoder:
    """Encodes with the pieces and scores of a SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.id_of = {library.id_to_piece(i): i for i in plain}
        self.rank_of = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.byte_id = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        joined = {c for p in self.id_of if len(p) > 1 for c in p}
        self.alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        self.known: dict[int, bytes] = {}
        self.differing = 0
        pairs = sorted(
            (self.id_of[p[:i]] << 32 | self.id_of[p[i:]], rank, self.id_of[p])
            for p, rank in self.rank_of.items() for i in range(1, len(p)) if p[:i] in self.id_of and p[i:] in self.id_of
        )
        pairs.append((2**62, np.inf, 0))
        self.pair, self.pair_rank, self.pair_id = (np.array(x, t) for x, t in zip(zip(*pairs, strict=True), (np.int64, np.float32, np.int32), strict=True))
        self.symbol = np.arange(0x110000, dtype=np.int32) + library.get_piece_size()
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of adjacent symbols; infinite where they don't join."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair, key)
        return np.where(self.pair[at] == key, self.pair_rank[at], np.float32(np.inf)), self.pair_id[at]

    def merge_short(self, cuts: list[str]) -> list[bytes]:
        """Ids of many short cuts at once: each round takes the best pair off every cut's agenda."""
        n, size = len(cuts), np.array([len(c) for c in cuts])
        width = int(size.max()) + 1
        symbols = np.full((n, width), -1, np.int32)
        filled = np.arange(width) < size[:, None]
        symbols[filled] = self.symbol[np.frombuffer("".join(cuts).encode("utf-32-le"), np.uint32)]
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int16), (n, 1))
        rank, merged = np.full((n, width), np.inf, np.float32), np.zeros((n, width), np.int32)
        joined = filled[:, 1:]
        rank[:, :-1][joined], merged[:, :-1][joined] = self._pairs(symbols[:, :-1][joined], symbols[:, 1:][joined])
        rows = np.arange(n)
        while len(rows):
            i = rank[rows].argmin(axis=1)
            more = rank[rows, i] < np.inf
            rows, i = rows[more], i[more]
            j = after[rows, i]
            symbols[rows, i], symbols[rows, j] = merged[rows, i], -1
            rank[rows, j] = np.inf
            k = after[rows, j]
            after[rows, i], before[rows, k] = k, i
            rank[rows, i], merged[rows, i] = self._pairs(symbols[rows, i], symbols[rows, k])
            h = before[rows, i]
            r, h, i = rows[h >= 0], h[h >= 0], i[h >= 0]
            rank[r, h], merged[r, h] = self._pairs(symbols[r, h], symbols[r, i])
        kept = symbols >= 0
        ids, ends = symbols[kept].astype(np.uint32), np.cumsum(kept.sum(axis=1))
        out = [x.tobytes() for x in np.split(ids, ends[:-1])]
        size = self.library.get_piece_size()
        for i in np.flatnonzero((symbols >= size).any(axis=1)).tolist():
            out[i] = array("I", self.merge(cuts[i])).tobytes()
        return out

    def merge(self, text: str) -> list[int]:
        """Ids of one cut: the best-scored adjacent pair merges first, the leftmost among equals."""
        rank_of = self.rank_of
        symbols: list[str] = list(text)
        last = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda = [(rank_of[p], i, p) for i in range(last - 1) if (p := symbols[i] + symbols[i + 1]) in rank_of]
        heapify(agenda)
        while agenda:
            _, i, merged = heappop(agenda)
            if not symbols[i] or (j := after[i]) == last or symbols[i] + symbols[j] != merged:
                continue
            symbols[i], symbols[j] = merged, ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (p := merged + symbols[k]) in rank_of:
                    heappush(agenda, (rank_of[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + merged) in rank_of:
                heappush(agenda, (rank_of[p], h, p))
        out = []
        for s in symbols:
            if s:
                i = self.id_of.get(s)
                out += [i] if i is not None else [self.byte_id[b] for b in s.encode()]
        return out

    def differs(self, cuts: list[str], results: list[bytes]) -> int:
        """How many cuts the library encodes otherwise; a lone character before each keeps it a cut of its own."""
        if not self.alone[10]:
            return 0
        lead = len(self.library.encode("\n"))
        theirs = self.library.encode(["\n" + c for c in cuts], num_threads=1)
        return sum(array("I", ids[lead:]).tobytes() != mine for ids, mine in zip(theirs, results, strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without begin and end ids; a null is an empty text."""
        texts = pc.replace_substring(texts.fill_null(""), _SPACE, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))
        data, offsets = text_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        space, alone = data == 32, self.alone[data]
        cut = space | alone
        cut[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes = run_hashes(_BYTE_VALUE[data], start)
        first, codes = distinct(hashes)
        known = self.known
        keys = hashes[first].tolist()
        new = [i for i, h in enumerate(keys) if h not in known]
        cuts = [data[start[i] : end[i]].tobytes().decode().replace(" ", _SPACE) for i in first[new].tolist()]
        short = [c for c in cuts if len(c) <= 32]
        merged = iter(self.merge_short(short) if short else ())
        results = [next(merged) if len(c) <= 32 else array("I", self.merge(c)).tobytes() for c in cuts]
        known.update(zip((keys[i] for i in new), results, strict=True))
        self.differing += self.differs(cuts, results)
        found = [known[h] for h in keys]
        lengths = np.array([len(x) for x in found]) // 4
        ids = np.frombuffer(b"".join(found), np.uint32)
        begins = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        upto = np.cumsum(counts)
        ids = ids[np.arange(upto[-1]) + np.repeat(begins[codes] - upto + counts, counts)]
        bounds = np.append(0, upto)[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _encoded(model: bytes, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        library = encoder.library
        ends = np.array([library.bos_id()], np.uint32), np.array([library.eos_id()], np.uint32)
        for batch in batches:
            for part in slices(batch, SLICE):
                texts = part.column("text")
                mine = encoder.encode(texts)
                if encoder.differing:
                    raise ValueError(f"{encoder.differing} cuts are encoded otherwise by the sentencepiece library")
                all_ids = [np.concatenate((ends[0], a, ends[1])) for a in mine]
                decoded = [library.decode(a.tolist()) for a in all_ids]
                plain = pc.replace_substring(texts.fill_null(""), _SPACE, " ")
                agrees = pc.equal(pa.array(decoded, pa.string()), plain)
                if digest:
                    ids = pa.array([hashlib.sha256(a.astype("<u4").tobytes()).hexdigest() for a in all_ids], pa.string())
                    decoded = [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
                else:
                    ids = pa.array([a.astype(np.int32) for a in all_ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(a) for a in all_ids], pa.int64()), ids, pa.array(decoded, pa.string()), agrees],
                    ["doc_id", "n_tokens", "ids", "decoded", "round_trip"],
                )

    return run


def _run(docs: DataFrame, model_file: str, digest: bool) -> DataFrame:
    ship_code()
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = "string" if digest else "array<int>"
    return docs.mapInArrow(_encoded(model, digest), f"doc_id long, n_tokens long, ids {ids}, decoded string, round_trip boolean")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    docs holds doc_id and text; other columns are ignored and a null text
    counts as empty. Returns doc_id, n_tokens, ids (with begin and end ids),
    decoded (the library's text for those ids) and round_trip (whether that is
    the text again). A cut that the library encodes otherwise fails the job.
    model_file is read where the job is started and
    sent along with the tasks.
    """
    return _run(docs, model_file, False)


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """As encode_documents, with SHA-256 digests in place of ids and decoded text.

    ids_sha256 is taken over the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 over the decoded text in UTF-8.
    """
    out = _run(docs, model_file, True)
    return out.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"), "round_trip")
