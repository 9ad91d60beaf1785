"""Test that embedded stylesheets hide an element only when the CSS rules are unambiguous."""

import pytest

from barwright.llm.html_text import render

BODY = '<p>story <span id="note" class="ad wide">offer</span>'


@pytest.mark.parametrize(
    "head",
    [
        "<style>.ad{display:none}</style>",
        "<style media=Screen>p, #note { color: red; DISPLAY: None !important }</style>",
        "<style>@import 'x'; /* { */ .ad { display: none }</style>",
        "<style>}} @media print { b { color: red } } .ad { display: none } i {</style>",
        "<style>.ad{display:none} .other{display:block}</style>",
    ],
)
def test_simple_class_or_id_selector_hides_element(head):
    assert render(head + BODY) == "story"


@pytest.mark.parametrize(
    "head",
    [
        "<style>.AD, .ads, #ad {display:none}</style>",
        "<style>nav .ad, .ad:hover, .ad.tall {display:none}</style>",
        "<style>@media print { .ad {display:none} }</style>",
        "<style media=print>.ad{display:none}</style>",
        "<style>/* .ad{display:none} */</style>",
        "<style>.ad{display:none} @media (min-width: 40em) { .wide {display:inline} }</style>",
        "<style>.ad{display:none}</style><style>p:hover .ad{display:inline}</style>",
        "<template><style>.ad{display:none}</style></template>",
        "<noscript><style>.ad{display:none}</style></noscript>",
    ],
)
def test_conditional_or_conflicting_rules_do_not_hide_text(head):
    assert render(head + BODY) == "story offer"


def test_inline_display_overrides_stylesheet_and_hiding_applies_to_descendants():
    page = '<b class=ad style="display:inline">kept</b><div class=ad><p>gone</div>'
    assert render("<style>.ad{display:none}</style>" + page) == "kept"
