"""Small documents for the tests: ordinary, odd, repeated and very long texts, all made up."""

import random

SCHEMA = "doc_id long, text string, lang string, count int"


def documents() -> list[tuple]:
    rng = random.Random(7)
    english = "the of and to in that is was for with river stone light paper winter".split()
    german = "der die und das nicht ein mit auf ich werden straße über häuser wasser".split()

    def text(words, size):
        return " ".join(rng.choice(words) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(size))

    base = text(english, 120)
    near = base.replace("river", "rivers", 1)
    rows = [(n, text(english, 60 + n), "en") for n in range(12)] + [(20 + n, text(german, 70 + n), "de") for n in range(12)]
    rows += [(40, base, "en"), (41, base, "en"), (42, near, "en"), (43, near + " end", "en")]
    rows += [(50, None, "en"), (51, "", None), (52, " \n\t ", "en"), (53, "one", "en"), (54, "!!! ??? 123", None)]
    rows += [(60, "a b\n" * 30 + "c", "en"), (61, text(english, 6000), "en"), (62, "é😀 Ünï \x00 x", None), (5, "again " + base, "en")]
    return [(*row, 1) for row in rows]
