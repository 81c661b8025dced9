"""Loading of ``tokenizers`` JSON files, and where their texts can be cut."""

from __future__ import annotations

import os


def default_tokenizer() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(model: str):
    """A tokenizer from its JSON text, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str) -> list[str]:
    """``text`` cut at blanks and line ends; the empty pieces between them have no tokens.

    Normalisation, special tokens and word splitting never join what such a
    character separates, so the pieces' tokens in order are those of the text.
    """
    return text.replace("\n", " ").split(" ")
