"""Small made-up documents: prose, near copies, and rows that real tables have by mistake."""

from __future__ import annotations

import random

WORDS = ("the of and river stone window garden Winter letter market silver morning bridge candle "
         "forest Zürich señor élan harbour lantern meadow orchard violin copper thunder").split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))


def documents() -> list[tuple]:
    """(doc_id, text, lang, n): 40 texts, near copies and copies of some, and odd rows."""
    rows = [(i, prose(i, 20 + 13 * i), "en", i) for i in range(40)]
    for i in range(5, 30, 5):
        words = rows[i][1].split(" ")
        words[len(words) // 2] = "changed"
        rows += [(100 + i, " ".join(words), "en", 0), (200 + i, rows[i][1], None, None)]
    return rows + [(300, None, "en", 1), (301, "", None, 1), (302, " \n\t ", "en", 1), (303, "word", "en", 1),
                   (304, "Word", "en", 1), (305, "one two three", "xx", 1), (306, "lone " * 3000, "en", 1)]


COLUMNS = "doc_id long, text string, lang string, n long"
