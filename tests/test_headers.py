import pytest

from pitchload.functions.headers import has_unsafe_characters, plain_name, plain_names


@pytest.mark.parametrize(("header", "expected"), [
    ("Distance 15 - 17.5 km/u", "Distance_15_B_17_DOT_5_km_u"),
    ("Heart Rate 86% - 93%", "Heart_Rate_86_B_93"),
    ("Heart Rate > 86%", "Heart_Rate_BT_86"),
    ("Total Distance", "Total_Distance"),
    ("  Max  Velocity  ", "Max_Velocity"),
    ("hr_over_86_pct_min", "hr_over_86_pct_min"),
    ("Error_XY", "Error_XY"),
])
def test_plain_name(header, expected):
    assert plain_name(header) == expected


def test_plain_names_reject_collisions():
    with pytest.raises(ValueError):
        plain_names(["Total Distance", "Total_Distance"])


def test_unsafe_names():
    assert has_unsafe_characters("Heart_Rate_Load_(Average)")
    assert not has_unsafe_characters("heart_rate_load_average")
