"""Comments in pages; all pages are made up for the tests."""

import pytest

from drawlake.llm.page_blocks import page_blocks


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>One</p><script>var a = '<!--';</script><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><style>a {} <!-- </style><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><!-- note --!><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><!-- note --><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><!-- note <p>Two</p>", ["One"]),
        ("<p>One</p><!-- note", ["One"]),
    ],
)
def test_only_comments_are_dropped(html, texts):
    assert [block.text for block in page_blocks(html)] == texts
