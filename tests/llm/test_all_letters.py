"""Token ids of every code point, against the tokenizers library."""

from tokenizers import Tokenizer

from tripaudit.llm import bpe
from tripaudit.llm.vocab import tokenizer_file


def test_every_code_point_is_encoded_as_by_the_library():
    path = tokenizer_file(bpe.WORD_VOCABULARY)
    library, own = Tokenizer.from_file(path), bpe.WordEncoder(path)
    library.no_truncation()
    points = [cp for cp in range(0x110000) if not 0xD800 <= cp < 0xE000]
    for start in range(0, len(points), 4096):
        text = " ".join(f"a{chr(cp)}b" for cp in points[start:start + 4096])
        ids = library.encode(text, add_special_tokens=False).ids
        if own.encode(text) != ids:
            wrong = [hex(cp) for cp in points[start:start + 4096] if own.encode(f"a{chr(cp)}b")
                     != library.encode(f"a{chr(cp)}b", add_special_tokens=False).ids]
            assert not wrong, (len(wrong), wrong[:20])
