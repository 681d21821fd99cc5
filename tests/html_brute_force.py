"""Brute-force link lister built on the standard library's HTML parser."""

import html.parser


class AnchorLister(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        if "href" in values:
            self.hrefs.append(values["href"])

    handle_startendtag = handle_starttag


def anchors(doc):
    if doc is None:
        return []
    p = AnchorLister()
    p.feed(doc)
    p.close()
    return p.hrefs
