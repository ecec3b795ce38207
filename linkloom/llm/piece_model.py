"""Parse a SentencePiece model file and rebuild it with components of the `tokenizers` library."""

import re
import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from linkloom.errors import SettingsError

# The metaspace marker, which represents a space in pieces.
SPACE_MARKER = "▁"

# Enum values for piece types and model types, as stored in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Piece types that input text can be encoded as.
_TEXT_PIECE_TYPES = (NORMAL, USER_DEFINED, BYTE)

_VARINT, _SIZED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the model."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields needed for encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise `SettingsError` if it cannot be rebuilt exactly."""
        model = _Message(content)
        trainer, normalizer = model.part(2), model.part(3)
        pieces = [_parse_piece(_Message(entry)) for entry in model.fields[1]]
        unsupported_checks = {
            "no unknown piece": all(piece.kind != UNKNOWN for piece in pieces),
            "neither unigram nor BPE": trainer.last(3, UNIGRAM) not in (UNIGRAM, BPE),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
            "markers at the ends of words": trainer.last(24, False),
            "spaces without markers": not normalizer.last(5, True),
            "a denormalizer": model.part(5).last(2, b""),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise SettingsError(
                f"unsupported SentencePiece model: {', '.join(reasons)}"
            )
        return cls(
            pieces,
            algorithm=trainer.last(3, UNIGRAM),
            byte_fallback=bool(trainer.last(35, False)),
            unknown_surface=trainer.last(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.last(2, b""),
            adds_prefix=bool(normalizer.last(3, True)),
            squeezes_spaces=bool(normalizer.last(4, True)),
        )

    def keeps_words_apart(self) -> bool:
        """Return True if no piece crosses a word boundary."""
        has_marker = any(piece.text == SPACE_MARKER for piece in self.pieces)
        return has_marker and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def symbols(self) -> list[str]:
        """Return the user-defined pieces, such as `<mask>`, longest first."""
        texts = (piece.text for piece in self.pieces if piece.kind == USER_DEFINED)
        return sorted(texts, key=len, reverse=True)

    def normalizer(self) -> Callable[[str], str] | None:
        """Return the normalizer to apply to the full text before prefixing, or None if not needed.

        The character map is not applied to user-defined `symbols`.
        """
        charmap_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        space_steps = []
        if self.squeezes_spaces:
            space_steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            space_steps.append(
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
            )
        char_normalizer = normalizers.Sequence(charmap_steps)
        space_normalizer = normalizers.Sequence(space_steps)
        symbol_re = re.compile(
            f"({'|'.join(map(re.escape, self.symbols())) or '(?!)'})"
        )

        def normalize(text: str) -> str:
            parts = symbol_re.split(text)
            parts[::2] = map(char_normalizer.normalize_str, parts[::2])
            return space_normalizer.normalize_str("".join(parts))

        return normalize if charmap_steps or space_steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized, prefixed text. Decoding does not strip the prefix."""
        # Spaces become markers before lookup, so input can never match a token containing a space.
        tokens = [
            p.text if p.kind in _TEXT_PIECE_TYPES else f" {p.text}" for p in self.pieces
        ]
        unk_id = next(
            token_id for token_id, p in enumerate(self.pieces) if p.kind == UNKNOWN
        )
        tokens[unk_id] = self.unknown_surface
        build_model = self._bpe if self.algorithm == BPE else self._unigram
        tokenizer = Tokenizer(build_model(tokens, unk_id))
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.decoder = decoders.Sequence(
            [decoders.ByteFallback(), decoders.Fuse()]
        )
        if self.algorithm == BPE:
            tokenizer.add_tokens(
                [AddedToken(text, normalized=True) for text in self.symbols()]
            )
        return tokenizer

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        # Score byte pieces low enough that the literal text `<0x41>` is never encoded as that byte.
        min_score = min(piece.score for piece in self.pieces)
        byte_score = len("<0x41>") * (min_score - 10) - 1

        def score_piece(piece: Piece) -> float:
            # A symbol outscores any other segmentation, and a long one outscores two short ones.
            if piece.kind == USER_DEFINED:
                return 0.1 * (len(piece.text.encode()) - 1)
            return byte_score if piece.kind == BYTE else piece.score

        vocabulary = list(zip(tokens, map(score_piece, self.pieces)))
        return models.Unigram(vocabulary, unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model, ranking merges by the merged piece's score since the file lists none.

        SentencePiece breaks ties by taking the leftmost pair, so longer left parts rank first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(entry: "_Message") -> Piece:
    (score,) = struct.unpack("<f", entry.last(2, bytes(4)))
    return Piece(entry.last(1, b"").decode(), score, entry.last(3, NORMAL))


class _Message:
    """A protobuf message keyed by field number. Varints are parsed as ints, the rest as bytes."""

    def __init__(self, content: bytes):
        self.fields: dict[int, list] = defaultdict(list)
        self._content, self._at = content, 0
        while self._at < len(content):
            field_number, wire_type = divmod(self._integer(), 8)
            if wire_type == _VARINT:
                self.fields[field_number].append(self._integer())
            else:
                size = (
                    self._integer()
                    if wire_type == _SIZED
                    else _FIXED_BYTES.get(wire_type)
                )
                self.fields[field_number].append(self._take(size))

    def last(self, field_number: int, default: int | bytes) -> int | bytes:
        return self.fields[field_number][-1] if self.fields[field_number] else default

    def part(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.fields[field_number]))

    def _take(self, size: int | None) -> bytes:
        if size is None or self._at + size > len(self._content):
            raise SettingsError("not a SentencePiece model file")
        self._at += size
        return self._content[self._at - size : self._at]

    def _integer(self) -> int:
        value = shift = 0
        while (byte := self._take(1)[0]) >= 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift
