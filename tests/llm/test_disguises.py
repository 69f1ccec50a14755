"""Long and spaced disguises, and text after a bare less-than sign."""

from strata.llm.main_text import Page


def test_bare_less_than_keeps_its_text():
    text = lambda html: "\n".join(t for _, t, _ in Page(html).blocks)
    assert text("<p>If a < b then stop") == "If a < b then stop"
    assert text("<p>whole</p><p>cut <a hre") == "whole\ncut"
