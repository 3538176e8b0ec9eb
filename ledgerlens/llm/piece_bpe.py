"""Byte-pair encoding with a SentencePiece vocabulary, by backtracking.

Merging pairs one by one gives the same tokens as a search from left to
right: take the longest vocabulary piece that starts here, go on if it is
compatible with the piece before it, otherwise try the next shorter one, and
step back when none is left.  Two pieces are compatible when merging their
joined text gives just these two again.  An Aho-Corasick automaton finds the
pieces, and a bit field remembers the positions from which the search failed,
so that each is tried once and the search is linear in the text.

Only the normalisation of such vocabularies is built in: a space is written
as ``▁``, and one is put before the text.  Characters that no piece holds
become one token for each UTF-8 byte.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
CHUNKS_KEPT = 1_000_000
LONGEST_KEPT = 48


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of one model."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in ids if source.is_control(i)}
        self.unknown = source.unk_id()
        special = self.silent | {self.unknown} | set(self.byte_of) | {i for i in ids if source.is_unused(i)}
        self.id_of = {self.pieces[i]: i for i in ids if i not in special}
        self.score = {p: source.get_score(i) for p, i in self.id_of.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("pieces that go on after a space are not supported")
        self.pairs: dict[tuple[str, str], bool] = {}
        # Letters that stand side by side in some piece; between any others a text can be cut.
        self.joined = {pair for p in self.id_of for pair in zip(p, p[1:], strict=False)}
        self.written: dict[str, str] = {}
        self.altered: dict[str, str] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        for piece in self.id_of:
            if len(piece) == 1:
                self.automaton.add_word(piece, 1)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: join the best pair, the first among equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        pair = left, right
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) > CHUNKS_KEPT:
                self.pairs.clear()
            known = self.pairs[pair] = self.merge(left + right) == [left, right]
        return known

    def search(self, text: str) -> list[str]:
        """The pieces of a text in which every character is a piece."""
        lengths: list[list[int]] = [[] for _ in text]
        for end, length in self.automaton.iter(text):
            lengths[end - length + 1].append(length)  # the shorter end first, so the longest is last
        failed, start, taken, rank = 0, 0, [], len(lengths[0]) - 1
        out: list[str] = []
        while start < len(text):
            here = lengths[start]
            while rank >= 0:
                end = start + here[rank]
                if not failed >> end & 1 and (not out or self.compatible(out[-1], text[start:end])):
                    break
                rank -= 1
            if rank >= 0:
                out.append(text[start:end])
                taken.append(rank)
                start, rank = end, len(lengths[end]) - 1 if end < len(text) else 0
            else:
                failed |= 1 << start
                start -= len(out.pop())
                rank = taken.pop() - 1
        return out

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of one stretch of a text, in which spaces stand only at the front."""
        out: list[int] = []
        if all(map(self.id_of.__contains__, text)):
            return [self.id_of[p] for p in self.search(text)]
        for known, part in _runs(text, self.id_of):
            if known:
                out += [self.id_of[p] for p in self.search(part)]
            else:
                out += [self.bytes[b] for b in part.encode()] if self.bytes else [self.unknown]
        return out

    def decode_bytes(self, ids: list[int]) -> bytes:
        """UTF-8 of the pieces, the space that encoding puts first included."""
        return b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in self.silent
                        else " ⁇ ".encode() if i == self.unknown
                        else self.pieces[i].replace(SPACE, " ").encode() for i in ids)

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).removeprefix(b" ").decode(errors="replace")

    def encode(self, text: str) -> list[int]:
        return [i for chunk in _chunks(text) for i in self.encode_chunk(chunk)]

    def write(self, chunk: str) -> str:
        """The ids of one stretch, joined by commas; ``altered`` gets it if it decodes to another text."""
        if (found := self.written.get(chunk)) is None:
            cut = next((i for i in range(len(chunk) - 1, 0, -1) if (chunk[i - 1], chunk[i]) not in self.joined), 0)
            if cut and len(chunk) <= LONGEST_KEPT:
                found = f"{self.write(chunk[:cut])},{self.write(chunk[cut:])}"
            else:
                found = ",".join(map(str, self.encode_chunk(chunk)))
            decoded = self.decode_bytes(list(map(int, found.split(",")))).decode(errors="replace")
            if decoded != chunk.replace(SPACE, " "):
                self.altered[chunk] = decoded
            if len(chunk) <= LONGEST_KEPT:
                if len(self.written) >= CHUNKS_KEPT:
                    self.written.clear()
                self.written[chunk] = found
        return found

    def both_ways(self, text: str) -> tuple[str, str]:
        """The ids of a text, joined by commas, and the text that they decode to."""
        chunks = _chunks(text)
        written = list(map(self.written.get, chunks))
        if None in written:
            written = [w or self.write(chunk) for w, chunk in zip(written, chunks, strict=True)]
        if self.altered:
            chunks = [self.altered.get(chunk, chunk) for chunk in chunks]
        return ",".join(written), "".join(chunks).replace(SPACE, " ").removeprefix(" ")


def _chunks(text: str) -> list[str]:
    """Stretches that no piece crosses: spaces, or a line feed, with what follows them."""
    if not text:
        return []
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in marked:
        return re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*", marked)
    return marked.replace("\n", " \n").replace(SPACE, " " + SPACE).split(" ")[1:]


def _runs(text: str, known: dict[str, int]) -> Iterator[tuple[bool, str]]:
    """Longest runs of characters that are all known, or all not."""
    start = 0
    for i in range(1, len(text) + 1):
        if i == len(text) or (text[i] in known) != (text[start] in known):
            yield text[start] in known, text[start:i]
            start = i


_codecs: dict[str, PieceCodec] = {}


def encode_documents(documents: DataFrame, model_path: str, ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), and the ids themselves if asked for.

    One row for each row of ``documents`` (doc_id, text), repeated rows and
    null ids included; a null text is encoded as an empty one: no ids.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    version, shared = hashlib.sha256(model).hexdigest(), documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if version not in _codecs:
                _codecs[version] = PieceCodec(shared.value)
            codec = _codecs[version]
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                written, decoded = zip(*map(codec.both_ways, texts), strict=True)
                columns = [part.column("doc_id"), pa.array([w.count(",") + bool(w) for w in written], pa.int64()),
                           pa.array([hashlib.sha256(w.encode()).hexdigest() for w in written]),
                           pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded])]
                if ids:
                    split = pc.split_pattern(pa.array([w or None for w in written], pa.string()), ",")
                    columns.append(split.cast(pa.list_(pa.int32())).fill_null([]))
                yield pa.record_batch(columns, names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * ids
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def document_piece_ids(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document encoded and decoded again."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], model))
