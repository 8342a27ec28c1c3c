"""Only one application at a time holds a folder."""

from __future__ import annotations

import pytest

from meridian.claims import Claim, LostClaim


def test_a_folder_is_held_until_released_or_expired(spark, tmp_path):
    folder = f"{tmp_path}/run"
    first = Claim.take(spark, folder)
    assert first and Claim.take(spark, folder) is None
    first.check()
    first.release()
    second = Claim.take(spark, folder)
    assert second.number == 2
    # As if its application had died and stopped renewing the claim.
    third = Claim.take(spark, folder, expiry=-1)
    assert third.number == 3
    with pytest.raises(LostClaim):
        second.check()
    third.check()
    for claim in (second, third):
        claim.release()
