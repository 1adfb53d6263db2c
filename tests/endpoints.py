"""A fake API endpoint that needs no network access."""

import json
import uuid
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from lauter.sources.api import HttpSource

URL = "https://directory.example/listings"


def fake_endpoint(log_dir, *pages, **options):
    """Create a source that serves ``pages[n - 1]`` as page n, followed by empty pages.

    Each entry is a record count, "error" (always fails) or "flaky" (fails once, then returns one
    record). Each request is logged to a file in ``log_dir`` because requests run in other processes.
    """
    log_path = Path(log_dir)
    log_path.mkdir(parents=True, exist_ok=True)

    def fake_get(url):
        page = int(parse_qs(urlsplit(url).query)["page"][0])
        is_retry = any(log_path.glob(f"{page}-*"))
        (log_path / f"{page}-{uuid.uuid4().hex}").write_text(url)
        page_spec = pages[page - 1] if page <= len(pages) else 0
        if page_spec == "error" or (page_spec == "flaky" and not is_retry):
            return 500, None
        n_records = 1 if page_spec == "flaky" else page_spec
        records = [
            {"id": f"{page}.{n}", "brewery_type": "Bar", "extra": [n]}
            for n in range(n_records)
        ]
        return 200, json.dumps(records, indent=1)

    return HttpSource(**{"url": URL, "get": fake_get} | options)


def requested_urls(log_dir):
    return sorted(file.read_text() for file in Path(log_dir).iterdir())
