"""Delivered files whose headers differ, and spreadsheet text in every notation."""

import gzip

from casewatch.sources import workbooks


def test_numeric_references_become_characters():
    assert workbooks._plain_references("&#9;NORTH&#160;&#xA;&#x1F600;&#60;&#x26;&amp;") == "\tNORTH \n\U0001F600&lt;&amp;&amp;"
