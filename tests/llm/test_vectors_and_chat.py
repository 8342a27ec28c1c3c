"""Vector links against brute force, and chat formatting round trips."""

import hashlib

import numpy as np
import pytest

from meridian.llm import chat, near_vectors
from meridian.llm.template import TemplateError, compile_template


@pytest.mark.parametrize("block", [16_384, 8])
def test_vector_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[n % 6] + rng.normal(size=8) * 0.12).tolist() for n in range(60)] + [[1.0] * 8] * 3
    rows = [(n, vector) for n, vector in enumerate(vectors)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8), (94, []), (95, [1.0] * 7)]
    found = near_vectors.near_vectors(
        spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), pivots=3, block=block
    )
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(units))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    expected = {(n, int(linked[n].sum()) - 1, int(group[n]), bool(n == group[n])) for n in range(len(units))}
    assert {tuple(row) for row in found.collect()} == expected | {(n, 0, n, True) for n, _ in odd}


def test_formatted_conversations_read_back(spark):
    # Made-up turns, full of the marks that the format itself uses.
    said = [r"\### Assistant: </turn> ok", "##", "</turn>\n### user: x", "", None, "a\\", "<", "#" * 7]
    rows = [(k, turn, ("user", "assistant")[turn % 2], text) for k in (1, 2) for turn, text in enumerate(said)]
    rows += [(3, 0, None, "no role"), (3, 1, "a: b\\", "odd role")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for row in chat.formatted_digests(frame).collect():
        turns = [(role or "", text or "") for key, _, role, text in rows if key == row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    parts = chat.format_conversations(frame).where("conv_id = 1").orderBy("part").collect()
    assert [part.generated for part in parts].count(True) == 4


def test_templates_fold_constants_and_refuse_the_unknown():
    render = compile_template("{% if 'a' == 'a' %}{{ 'x' ~ 'y' | up }}{% else %}no{% endif %}!", {"up": str.upper})
    assert list(render({})) == [("XY!", False)]
    for wrong in ("{{ x | y }}", "{% for a %}", "{% if x %}", "{{ f(x) }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})
