"""Main text under names and markup that mislead, on made-up pages unlike those the model learns from."""

from __future__ import annotations

import itertools
import math

import pytest

from celltraffic.llm.html_extraction import PageModel, parse
from celltraffic.llm.license_scan import Templates
from celltraffic.llm.page_examples import labelled_pages

LINE = "Engineers opened the old lock on Monday, and forty boats passed before the evening rain set in over the valley."
NAV = "<nav><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul></nav>"


@pytest.fixture(scope="module")
def model() -> PageModel:
    return PageModel(labelled_pages())


@pytest.mark.parametrize("element", [
    '<div class="content no-sidebar">', '<article class="ad-free related-stories">', '<div class="comments-off">', '<div class="post has-sidebar">',
    '<main class="without-ads">', '<section class="story comments-open">'])
def test_names_do_not_hide_an_article(model, element):
    tag = element[1:].split()[0]
    page = (f"<html><body>{NAV}{element}<h1>Lock opened</h1><p>{LINE}</p><p>{LINE} {LINE}</p></{tag}>"
            f"<div class=sidebar><p>{LINE}</p></div><footer>Imprint</footer></body></html>")
    assert model.extract(page) == f"Lock opened\n{LINE}\n{LINE} {LINE}"


def test_markup_inside_an_article(model):
    """A quote in a bare attribute, a paragraph that is one link, a custom element in a sentence, comments behind."""
    page = (f"<html><body>{NAV}<article><p title=it's>{LINE}</p><p>{LINE}</p><p><a href='/more'>{LINE}</a></p>"
            f"<p>A <x-term>lock</x-term> lifts boats. {LINE}</p></article>"
            "<div class=responses><div><p>Nice article, thank you!</p></div><div><p>I was there and saw it all.</p></div></div></body></html>")
    assert model.extract(page) == f"{LINE}\n{LINE}\n{LINE}\nA lock lifts boats. {LINE}"


def test_marginals_equal_enumeration(model):
    """Every labelling of a small page weighed by itself."""
    page = f"<body><div class=menu><a href=/>Home</a></div><article><h1>Lock</h1><p>{LINE}</p></article><p>Imprint</p></body>"
    nodes, _ = parse(page, labelled=False)
    weights = [0.0] * len(nodes)
    total = 0.0
    for states in itertools.product((0, 1), repeat=len(nodes)):
        own = sum(s * sum(model.evidence.get(f, 0.0) for f in n.features()) for s, n in zip(states, nodes))
        weight = math.exp(own + sum(model.pair[states[n.parent]][s] for s, n in zip(states, nodes) if n.parent >= 0))
        total += weight
        weights = [w + s * weight for w, s in zip(weights, states)]
    assert model.marginals(nodes) == pytest.approx([w / total for w in weights], rel=1e-9)


def test_longest_passage_reaches_the_threshold_exactly():
    """Two word pairs of a licence within three of a text have a coefficient of exactly 0.8."""
    assert Templates([("short", "alpha beta gamma")], 0.8).longest == [3]
