"""Token ids of a corpus as flat binary files that training jobs map into memory.

Documents are range-partitioned by id. Each partition becomes three files: ``.bin`` holds all token ids
as little-endian unsigned integers (16 bits where the vocabulary allows it, else 32), ``.idx`` the
64-bit position of every document in that file and of its end, ``.ids`` the 64-bit document ids (the
smallest integer stands for null). The index table lists the files in order; ``base``, a prefix sum of the
partitions' token counts, turns positions in a file into positions in the corpus.

Every attempt of a task writes files of its own and the index names only those of the attempt that
finished, so lost executors leave unused files but no wrong ones.
"""

from __future__ import annotations

import functools
import json
import os
import string
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.text import slices
from riskloom.session import run_folder, ship_library

NULL_ID = -(2**63)
CACHED_WORDS = 150_000
TEXT_AT_ONCE = 2_000_000
# how tokenizers that encode words by themselves split a text: endings, letters, single digits, other signs
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# byte-level vocabularies spell printable Latin-1 bytes as themselves and the others from U+0100 on
_OTHER_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_OTHER_BYTES)}


class RecentWords:
    """A dictionary that forgets what was not asked for since it was last full."""

    def __init__(self):
        self.new: dict = {}
        self.old: dict = {}

    def age(self) -> None:
        if len(self.new) > CACHED_WORDS:
            self.old, self.new = self.new, {}

    def missing(self, words: set) -> list:
        """The words that are not known; the others are kept for longer."""
        unknown = []
        for word in words.difference(self.new):
            found = self.old.get(word)
            if found is None:
                unknown.append(word)
            else:
                self.new[word] = found
        return unknown


class WordEncoder:
    """Encodes texts word by word, remembering recent words.

    Valid for byte-level tokenizers that drop white space, fold case and split letters from punctuation: the ids of
    a text are those of its words in order, and those of a word are those of its letters and of the
    punctuation after them. What is forgotten is encoded again, so the memory only saves time.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.words, self.parts = RecentWords(), RecentWords()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes of ``self.type``."""
        split = [(t or "").encode("utf-8").split() for t in texts]
        self.words.age()
        self.parts.age()
        pieces, letters_only = {}, set()
        for word in self.words.missing({w for words in split for w in words}):
            text = word.decode("utf-8")
            letters = text.rstrip(string.punctuation)
            # some letters turn into a letter and a mark, which would join the punctuation
            folded = letters.lower() if letters.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", letters))
            if folded.isalpha():
                pieces[word] = folded, text[len(letters):]
                letters_only.add(folded)
            else:
                pieces[word] = text, ""
        # letters need no splitting, so they go straight to the model, spelled in its byte alphabet
        for part in self.parts.missing(letters_only):
            spelled = part if part.isascii() else part.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
            self.parts.new[part] = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.type).tobytes()
        new = self.parts.missing({p for pair in pieces.values() for p in pair if p not in letters_only})
        for at in range(0, len(new), 5_000):
            some = new[at : at + 5_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.parts.new[part] = np.array(found.ids, self.type).tobytes()
        for word, (letters, rest) in pieces.items():
            self.words.new[word] = self.parts.new[letters] + self.parts.new[rest]
        known = self.words.new
        return [b"".join([known[w] for w in words]) for words in split]


class TextEncoder:
    """Encodes whole texts, whatever the tokenizer."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        return [np.array(f.ids, self.type).tobytes() for f in found]


def encodes_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer treats every word by itself in the way ``WordEncoder`` relies on."""
    settings = json.loads(tokenizer_json)
    normalizers = (settings.get("normalizer") or {}).get("normalizers", [])
    splitters = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [n["type"] for n in normalizers] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splitters] != ["Split", "ByteLevel"]:
        return False
    split, spell = splitters
    return (normalizers[1]["pattern"], normalizers[1]["content"]) == ({"Regex": r"\s+"}, " ") and \
        (split["pattern"], split["behavior"], split["invert"]) == ({"Regex": WORD_PARTS}, "Removed", True) and \
        not spell["use_regex"] and not spell["add_prefix_space"] and settings["model"]["type"] == "BPE" and \
        not settings["model"].get("ignore_merges") and not settings["model"].get("dropout")


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """One encoder per Python worker, which serves many tasks."""
    return (WordEncoder if encodes_words(tokenizer_json) else TextEncoder)(tokenizer_json)


def _create(folder: str, name: str):
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")


def _open(folder: str, name: str) -> np.ndarray:
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(f"{path}/{name}").read_buffer(), np.uint8)
    with system.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read_buffer(), np.uint8)


def write_token_files(documents: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Write the files of ``documents`` under ``folder`` and return their index table: ``part``, ``name``,
    ``width`` (bytes per id), ``n_documents``, ``n_tokens`` and ``base``.

    Any tokenizer of the tokenizers library will do; those that treat words by themselves are faster.
    ``end_id`` follows every document. Null texts are empty. Documents stand in ascending order of id,
    nulls first; rows that share an id all stay, ordered by text.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(shared.value), uuid.uuid4().hex
        end = np.array([end_id], encoder.type).tobytes()
        width, position, rows = encoder.type.itemsize, 0, 0
        with _create(folder, f"{name}.bin") as ids, _create(folder, f"{name}.idx") as index, _create(folder, f"{name}.ids") as keys:
            index.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                for piece in slices(batch, TEXT_AT_ONCE):
                    encoded = [e + end for e in encoder.encode(piece.column("text").to_pylist())]
                    ids.write(b"".join(encoded))
                    ends = position + np.cumsum([len(e) // width for e in encoded])
                    index.write(ends.astype("<i8").tobytes())
                    keys.write(piece.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                    position, rows = int(ends[-1]), rows + len(encoded)
        if rows:
            yield pa.record_batch([[TaskContext.get().partitionId()], [name], [width], [rows], [position]],
                                  schema=pa.schema([("part", pa.int64()), ("name", pa.string()), ("width", pa.int64()),
                                                    ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # written before it is read, because computing it again would write other files
    ordered.mapInArrow(write, "part long, name string, width long, n_documents long, n_tokens long").write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files alone: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = _open(folder, f"{row['name']}.bin").view(f"<u{row['width']}")
            offsets = _open(folder, f"{row['name']}.idx").view("<i8")
            keys = _open(folder, f"{row['name']}.ids").view("<i8")
            for at in range(0, len(keys), 20_000):
                cut = offsets[at : at + 20_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
                some = keys[at : at + 20_000]
                yield pa.record_batch([pa.array(some, mask=some == NULL_ID), pa.array(cut[:-1] + row["base"]),
                                       pa.array(np.diff(cut)), pa.array(sums, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (index.repartition("part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write token files of ``documents`` in the shared folder and return what they hold per document.
    ``tokenizer`` is the path of any tokenizer file, by default the word tokenizer in ``TOKENIZER_DIR``, and
    ``end_id`` the id that its vocabulary has for the end of a text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    folder = run_folder(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, text, end_id, folder), folder)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids."""
    return tokenized_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
