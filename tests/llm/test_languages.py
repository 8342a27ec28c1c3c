"""Known and unknown languages of texts."""

from __future__ import annotations

import numpy as np

from meridian.llm.languages import TABLE, LanguageModel, runs


def test_the_mixture_decides_whether_a_text_is_in_a_known_language():
    # A made-up language that knows "sea" well, and in which "fog" is just short of a known word.
    logs = np.full((TABLE, 1), -np.log(TABLE))
    logs[runs("sea")[0]] = -2
    logs -= np.log(np.exp(logs).sum())
    logs[runs("fog")[0]] = LanguageModel(["x"], logs).limits - 0.05
    model = LanguageModel(["x"], logs)
    assert not model.knows("fog") and model.knows("sea")
    # Most words fall short on their own, but the language explains the text best.
    assert model.knows("sea sea fog fog fog")
    assert not model.knows("sea qxz vkj wqp zzx jjq")
