"""SentencePiece token ids that know which bytes of the original text they stand for.

A text is first normalised through the model's compiled character map: at each
place the longest prefix that the map knows is replaced, and for every byte of
the result the source byte is kept. The normalised text falls into words, which
the model's merges never cross; each is merged into pieces once and remembered.
The ends of the pieces are then looked up among the source bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.shingles import row_slices

SPACE = "▁"          # stands for a space in pieces
CACHED_WORDS = 400_000
LONGEST_CACHED = 100     # longer words seldom come again
LEARNT_TEXT = 1 << 20    # characters of texts whose new words are merged together
_NEVER = 1 << 30         # the order of a merge that the model does not have
ENCODED = "doc_id long, ids array<int>, ends array<int>, decoded string"


class CharacterMap:
    """The compiled map of a model's normaliser: a trie of prefixes and their replacements.

    The map is a byte count, a trie as a double array of 32-bit units, and the
    replacements, each ended by a zero byte. Of a unit, bits 0 to 7 and 31 hold
    its label, bit 8 says that a prefix ends there, and bits 9 to 30 hold the
    offset of its children.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text`` from ``at`` on."""
        if not self.units:
            return None
        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 1 << 9) >> 6)

        node, found = children(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & (1 << 31 | 0xFF) != text[end]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & (1 << 31) - 1
                found = end + 1 - at, self.replacements[start:self.replacements.index(0, start)]
        return found


class Pieces(dict):
    """Token ids and source lengths of words, as packed pairs of 32-bit integers, each merged once."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as format

        model = format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.path, self.rules, kind = path, model.normalizer_spec, format.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or model.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)):
            raise ValueError(f"{path} is no plain byte-pair model with single bytes for unknown characters")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        self.rank = {piece: (-model.pieces[i].score, i) for piece, i in normal.items()}
        single = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.bytes = [single[b] for b in range(256)]
        self.end = next(i for i, p in enumerate(model.pieces) if p.piece == model.trainer_spec.eos_piece)
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == kind.NORMAL else b"" for p in model.pieces]
        for b, i in single.items():
            self.surface[i] = bytes([b])
        # Words are cut before spaces unless a piece has a space after another character.
        self.cut = all(SPACE not in piece.lstrip(SPACE) for piece in normal)
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Number all pieces and single-byte characters, and list which two make up a third."""
        number = {symbol: i for i, symbol in enumerate(dict.fromkeys([*self.rank, *map(chr, range(128))]))}
        self.characters = np.full(0x110000, -1, np.int32)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = i
        known = [self.rank.get(symbol) or (0, self.bytes[ord(symbol)]) for symbol in number]
        self.tokens = np.array([(i, len(symbol.replace(SPACE, " ").encode())) for symbol, (_, i) in zip(number, known)], np.int32)
        _, order = np.unique([worth for worth, _ in known], return_inverse=True)
        self.order = np.append(order, _NEVER)  # the last number stands for no piece
        joints = {(number[piece[:cut]] << 32) + number[piece[cut:]]: number[piece] for piece in self.rank
                  for cut in range(1, len(piece)) if piece[:cut] in number and piece[cut:] in number}
        self.halves = np.array(sorted(joints) + [2**63 - 1], np.int64)
        self.joints = np.array([joints[x] for x in sorted(joints)] + [len(number)], np.int32)

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours make up, or the number for none."""
        both = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.halves, both)
        return np.where(self.halves[at] == both, self.joints[at], self.joints[-1])

    def learn(self, words: list[str]) -> None:
        """Merge new words together: in each round, every word joins its best two neighbours."""
        text = "".join([SPACE + word for word in words]).replace(" ", SPACE)
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(word) + 1 for word in words], np.int64)
        number = np.arange(len(words))
        # Words with characters of several tokens are merged on their own when they are asked for.
        known = np.minimum.reduceat(symbols, np.cumsum(lengths) - lengths) >= 0
        symbols, number, lengths = symbols[np.repeat(known, lengths)], number[known], lengths[known]
        joint = np.append(self._joint(symbols[:-1], symbols[1:]), self.joints[-1:])[:len(symbols)]
        joint[np.cumsum(lengths) - 1] = self.joints[-1]
        while len(number):
            best = np.minimum.reduceat((self.order[joint] << 32) + np.arange(len(joint)), np.cumsum(lengths) - lengths)
            merges = best >> 32 < _NEVER
            done = np.repeat(~merges, lengths)
            packed, start = self.tokens[symbols[done]].tobytes(), 0
            for i, end in zip(number[~merges].tolist(), (8 * np.cumsum(lengths[~merges])).tolist()):
                self[words[i]] = packed[start:end]
                start = end

            at = best[merges] & 0xFFFFFFFF
            symbols[at] = joint[at]
            kept = ~done
            kept[at + 1] = False
            joint[at] = joint[at + 1]
            place = np.cumsum(kept)[at] - 1
            symbols, joint, number, lengths = symbols[kept], joint[kept], number[merges], lengths[merges] - 1
            ends = np.cumsum(lengths)
            right, left = place[place + 1 < ends], place[place > ends - lengths]
            joint[right] = self._joint(symbols[right], symbols[right + 1])
            joint[left - 1] = self._joint(symbols[left - 1], symbols[left])

    def __missing__(self, word: str) -> bytes:
        """Ids and lengths of a space followed by ``word``."""
        pairs = []
        for piece in self._merged(SPACE + word.replace(" ", SPACE)):
            size = len(piece.replace(SPACE, " ").encode())
            if piece in self.rank:
                pairs.append((self.rank[piece][1], size))
            else:  # an unknown character; the last of its bytes stands for all of it
                data = piece.encode()
                pairs += [(self.bytes[b], 0) for b in data[:-1]] + [(self.bytes[data[-1]], size)]
        packed = np.array(pairs, np.int32).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = packed
        return packed

    def _merged(self, text: str) -> list[str]:
        """Pieces of ``text``: the neighbours with the best joint piece are merged first, on ties the left ones."""
        pieces, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        waiting = []

        def consider(left: int) -> None:
            if 0 <= left and after[left] < len(text):
                joint = pieces[left] + pieces[after[left]]
                if joint in self.rank:
                    heapq.heappush(waiting, (self.rank[joint][0], left, after[left], joint))

        for left in range(len(text) - 1):
            consider(left)
        while waiting:
            _, left, right, joint = heapq.heappop(waiting)
            if pieces[left] and pieces[right] and pieces[left] + pieces[right] == joint:
                pieces[left], pieces[right], after[left] = joint, "", after[right]
                if after[left] < len(text):
                    before[after[left]] = left
                consider(before[left])
                consider(left)
        return [piece for piece in pieces if piece]

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text as the model sees it, with spaces for its space sign, and the source byte of each byte.

        The first space is the one that the model puts before a text. No source
        bytes are returned if each byte after it stands for itself.
        """
        rules = self.rules
        if not self.map.units and not rules.remove_extra_whitespaces and rules.add_dummy_prefix and SPACE not in text:
            return " " + text if text else "", None
        data, sign, at = text.encode(), SPACE.encode(), 0
        result, source = bytearray(), []
        while at < len(data):
            size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, new = self.map.longest_prefix(data, at) or (size, data[at:at + size])
            new = new.replace(sign, b" ")
            if rules.remove_extra_whitespaces and (not result or result.endswith(b" ")):
                new = new.lstrip(b" ")
            result += new
            source += [at] * len(new)
            at += size
        kept = len(result)
        if rules.remove_extra_whitespaces:
            kept = len(result.rstrip(b" "))
            at = source[kept] if kept < len(source) else at
        prefix = rules.add_dummy_prefix and (kept > 0 or bool(data) and not rules.remove_extra_whitespaces)
        return " " * prefix + result[:kept].decode(), np.array((source[:1] or [0]) * prefix + source[:kept] + [at], np.int64)

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text and the byte of the text at which each one ends."""
        waiting, size = [], 0
        for text in texts:
            plain, source = self.normalised(text)
            if plain and (not self.cut or plain[0] != " "):
                raise ValueError("the model does not begin words with a space")
            words = re.findall(" ( *[^ ]+| *$)", plain) if "  " in plain else plain[1:].split(" ") if plain else []
            waiting.append((words, source))
            size += len(plain)
            if size > LEARNT_TEXT:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[tuple[list[str], np.ndarray | None]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [word for word in set().union(*[words for words, _ in texts]).difference(self) if len(word) <= LONGEST_CACHED]
        if new:
            self.learn(new)
        for words, source in texts:
            pairs = np.frombuffer(b"".join([self[word] for word in words]), np.int32).reshape(-1, 2)
            ends = np.cumsum(pairs[:, 1], dtype=np.int64)
            yield pairs[:, 0], np.maximum(ends - 1, 0) if source is None else source[ends]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of one text and the byte of the text at which each one ends."""
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space that the model puts before it."""
        data = b"".join([self.surface[i] for i in ids.tolist()])
        return data[data.startswith(b" "):].decode(errors="replace")


_loaded: list[Pieces] = []


def pieces_of(path: str) -> Pieces:
    """The pieces of a model file, kept while the Python worker lives."""
    if not _loaded or _loaded[0].path != path:
        _loaded[:] = [Pieces(path)]
    return _loaded[0]


def encoded_documents(docs: DataFrame, model: str) -> DataFrame:
    """Token ids of each document, the original bytes they stand for, and the text decoded from them.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    input row: doc_id; ids, closed by the model's end id; ends, the byte of the
    UTF-8 text at which each token ends and the next begins; and decoded. The bytes
    of an unknown character are tokens of their own, of which the last one stands
    for the character. A null or empty text is the end id alone, and decodes to an
    empty text; an empty table gives an empty result. ``model`` is the path of a
    byte-pair model with byte fallback, on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for first, part in row_slices(batch.column(1)):
                ids, ends, sizes, texts = [], [], [0], []
                for found, until in pieces.encode_all(text or "" for text in part.to_pylist()):
                    last = until[-1:] if len(until) else [0]
                    ids += [found, [pieces.end]]
                    ends += [until, last]
                    sizes.append(sizes[-1] + len(found) + 1)
                    texts.append(pieces.decode(found))
                lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(x).astype(np.int32))) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *lists, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "ends", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of its decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
