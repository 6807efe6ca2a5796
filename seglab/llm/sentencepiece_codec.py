"""Encoding and decoding with a SentencePiece BPE model, distinct words sharing the work on common beginnings.

For every beginning of a word there is exactly one last piece in its encoding, and it doesn't depend on what follows. The
forward pass below finds it for each length in turn: a piece may follow the last piece before it if the model, given the
two joined, would split them just there. New words are sorted, so that neighbours share beginnings, as on a depth-first
walk through a trie; the forward results of the shared part are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from seglab.llm import text_arrays as ta
from seglab.llm.unit_tokens import Ids, UnitMemory

MARK = "▁"


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's content, to be sent to the tasks; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class SharedPrefixCodec:
    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(pieces.get_piece_size())
        names = pieces.id_to_piece(list(every))
        plain = [i for i in every if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.id_of = {names[i]: i for i in plain}
        self.score = {names[i]: pieces.get_score(i) for i in plain}
        self.byte_id = {int(names[i][1:-1], 16): i for i in every if pieces.is_byte(i)}
        self.longest = max(map(len, self.id_of))
        self.fits: dict[tuple[str, str], bool] = {}
        self.memory = UnitMemory(self._encode_new, lower=False)
        raw = [b"" for _ in every]
        for i in plain:
            raw[i] = names[i].replace(MARK, " ").encode("utf-8")
        for value, i in self.byte_id.items():
            raw[i] = bytes([value])
        self.size = np.array([len(r) for r in raw])
        self.at = np.cumsum(self.size) - self.size
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def merge(self, text: str) -> list[str]:
        """The model's own rule: join the neighbours whose union scores highest, the leftmost of equals, while any can be."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max(((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        found = self.fits.get((before, piece))
        if found is None:
            found = self.merge(before + piece) == ([before, piece] if before else [piece])
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            self.fits[before, piece] = found
        return found

    def split_words(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``."""
        last: list[str] = [""]  # the last piece of each beginning of the current word
        previous = ""
        for word in words:
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if (piece in self.score or start == end - 1) and self.may_follow(last[start], piece):
                        last.append(piece)
                        break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            yield found[::-1]
            previous = word

    def _encode_new(self, new: list[bytes]) -> list[list[int]]:
        marked = [u.decode("utf-8").replace(" ", MARK) for u in new]
        order = sorted(range(len(marked)), key=marked.__getitem__)
        runs: list[list[int]] = [[] for _ in marked]
        for i, pieces in zip(order, self.split_words([marked[i] for i in order])):
            for piece in pieces:
                known = self.id_of.get(piece)
                runs[i] += [known] if known is not None else [self.byte_id[b] for b in piece.encode("utf-8")]
        return runs

    def encode(self, column: pa.Array) -> Ids:
        """Ids of every text of a string column; a text that isn't empty is read with a blank before it."""
        texts = ta.read_texts(pc.replace_substring(column, MARK, " "))  # to the model, both are the same
        filled = np.diff(texts.bounds) > 0
        data = np.insert(texts.data, texts.bounds[:-1][filled], ord(" "))
        texts = ta.Texts(data, texts.bounds + np.concatenate(([0], np.cumsum(filled))))
        blank, line = data == ord(" "), data == ord("\n")
        breaks = np.zeros(len(data), bool)
        breaks[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]  # no piece goes on across these
        return self.memory.encode(texts, ta.cut(texts, np.ones(len(data), bool), breaks))

    def decode(self, ids: Ids) -> ta.Texts:
        """The texts that ids stand for, without the blank before each."""
        size = self.size[ids.ids]
        ends = np.concatenate(([0], np.cumsum(size)))
        data = self.raw[np.repeat(self.at[ids.ids] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[ids.bounds]
        filled = np.diff(bounds) > 0
        return ta.Texts(np.delete(data, bounds[:-1][filled]), bounds - np.concatenate(([0], np.cumsum(filled))))


_codecs: dict[int, SharedPrefixCodec] = {}


def codec(model: bytes) -> SharedPrefixCodec:
    """This process's codec for a model; it remembers words between batches."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = SharedPrefixCodec(model)
    return _codecs[key]


def encode_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, ids``. Null and empty texts have no ids.

    Repeated rows get equal results; an empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(tokenizer_folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(model.value)
        for batch in ta.slices(batches):
            ids, bounds = tool.encode(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` with the ``text`` they stand for; null ids give an empty text.

    This restores what was encoded, except that the mark U+2581 comes back as a blank.
    """
    model = encoded.sparkSession.sparkContext.broadcast(model_bytes(tokenizer_folder))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists = part.column("ids")
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                texts = tool.decode(Ids(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)))))
                column = pa.Array.from_buffers(
                    pa.string(), part.num_rows, [None, pa.py_buffer(texts.bounds.astype(np.int32)), pa.py_buffer(texts.data)]
                )
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists, "text": column})

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
