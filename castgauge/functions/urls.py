"""Derive download URLs and file names from catalog links without making network requests."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    url_decode,
    when,
)

# File extensions that identify a direct download URL.
DATA_EXTENSIONS = "zip tar gz bz2 xz csv parquet h5 hdf5 pkl pickle json jsonl tsv arrow feather".split()

# Matches the file name in a Content-Disposition header, in plain or RFC 5987 form.
_CONTENT_DISPOSITION_FILENAME = r"""(?iU)filename\*?=["']?(?:UTF-8'')?([^"';\s]+)"""

# Matches the URL path: everything after the scheme and host, up to the query or fragment (RFC 3986, appendix B).
_PATH = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


@dataclass(frozen=True)
class Hosts:
    """Hostnames of sites with known URL patterns."""

    code: str = "code.example"
    raw_code: str = "raw.code.example"
    preprints: str = "preprints.example"
    doi: str = "doi.example"
    hub: str = "hub.example"


def url_path(url: Column) -> Column:
    """Extract the path from a URL. Unlike `parse_url`, this tolerates malformed URLs."""
    return regexp_extract(url, _PATH, 1)


def is_direct_download(url: Column) -> Column:
    """Check whether the URL points directly to a data file or archive."""
    return url_path(url).rlike(rf"(?i)\.({'|'.join(DATA_EXTENSIONS)})\z")


def _rewrite_url(url: Column, host: str, path_pattern: str, replacement: str) -> Column:
    pattern = rf"(?is)\Ahttps?://{re.escape(host)}/{path_pattern}"
    return when(url.rlike(pattern), regexp_replace(url, pattern, replacement))


def raw_code_url(url: Column, hosts: Hosts) -> Column:
    """Convert a code host's blob URL to its raw file URL. Return null for any other URL."""
    return _rewrite_url(
        url,
        hosts.code,
        r"([^/]+)/([^/]+)/blob/(.+)",
        f"https://{hosts.raw_code}/$1/$2/$3",
    )


def preprint_pdf_url(url: Column, hosts: Hosts) -> Column:
    """Convert a preprint's abstract URL to its PDF URL. Return null for any other URL."""
    return _rewrite_url(
        url, hosts.preprints, r"abs/(.+)", f"https://{hosts.preprints}/pdf/$1"
    )


def select_download_url(homepage: Column, paper_url: Column, hosts: Hosts) -> Column:
    """Return struct(download_url, url_type) for the highest-priority candidate among a dataset's links."""
    ranked_urls = [
        (when(is_direct_download(homepage), homepage), "homepage"),
        (raw_code_url(homepage, hosts), "code_raw"),
        (preprint_pdf_url(homepage, hosts), "preprint_pdf"),
        (when(is_direct_download(paper_url), paper_url), "paper_url"),
        (raw_code_url(paper_url, hosts), "code_raw"),
        (homepage, "homepage"),
    ]
    candidates = [
        struct(url.alias("download_url"), lit(kind).alias("url_type"))
        for url, kind in ranked_urls
    ]
    return get(
        F.filter(
            array(*candidates), lambda candidate: candidate["download_url"].isNotNull()
        ),
        0,
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, preserving plus signs and percent signs that do not start a valid escape."""
    escaped = regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def file_name(url: Column, content_disposition: Column) -> Column:
    """Return the Content-Disposition file name, falling back to the last path segment and then a hash of the URL."""
    header_filename = percent_decode(
        regexp_extract(content_disposition, _CONTENT_DISPOSITION_FILENAME, 1)
    )
    last_segment = substring_index(url_path(url), "/", -1)
    hashed_filename = concat(substring(md5(url), 1, 12), lit(".bin"))
    return coalesce(
        nullif(header_filename, lit("")), nullif(last_segment, lit("")), hashed_filename
    )


def hub_segments(url: Column, hosts: Hosts) -> Column:
    """Return the path segments after the hub's /datasets/ prefix, or null for any other URL."""
    dataset_path = get(split(url, re.escape(f"{hosts.hub}/datasets/"), 2), 1)
    return split(regexp_replace(dataset_path, r"/+\z", ""), "/")
