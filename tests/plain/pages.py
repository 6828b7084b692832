"""Reference implementations of the portal page and download jobs, using a full DOM tree per page."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from tests.plain.grids import workbook_grid
from tests.plain.leads import first_row_per_key
from tests.support.tables import read_rows


@dataclass
class Node:
    tag: str
    attributes: dict[str, str]
    ancestors: list["Node"]
    children: list["Node | str"] = field(default_factory=list)

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.attributes.get(name, default)

    def walk(self) -> Iterator["Node | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Node) and child.tag not in ("script", "style"):
                yield from child.walk()

    def find(self, *tags: str) -> list["Node"]:
        return [
            node for node in self.walk() if isinstance(node, Node) and node.tag in tags
        ]

    def anchors(self) -> list["Node"]:
        return [node for node in self.find("a") if "href" in node.attributes]

    @property
    def text(self) -> str:
        return " ".join(
            "".join(node for node in self.walk() if isinstance(node, str)).split()
        )

    @property
    def tight_text(self) -> str:
        return "".join(node.strip() for node in self.walk() if isinstance(node, str))


class TreeBuilder(HTMLParser):
    """Parse an HTML page into a DOM tree. Assumes balanced tags."""

    def __init__(self, html: str | None):
        super().__init__()
        self.path = [Node("", {}, [])]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, list(self.path))
        self.path[-1].children.append(node)
        self.path += [] if tag in ("input", "meta") else [node]

    def handle_endtag(self, tag):
        if self.path[-1].tag == tag:
            self.path.pop()

    def handle_data(self, data):
        siblings = self.path[-1].children
        siblings.append(
            siblings.pop() + data
            if siblings and isinstance(siblings[-1], str)
            else data
        )


def _read_pages(folder: str, kind: str | None = None) -> list[dict]:
    """Return parsed pages sorted by ID. If `kind` is given, keep only pages of that kind with HTTP status 200."""
    pages = sorted(read_rows(folder, "panel_pages"), key=lambda page: page["page_id"])
    filtered_pages = [
        page
        for page in pages
        if kind is None or (page["page_kind"], page["http_status"]) == (kind, 200)
    ]
    return [
        page | {"tree": TreeBuilder(page["html"]).path[0]} for page in filtered_pages
    ]


def _get_query_param(address: str | None, name: str) -> str | None:
    return next(iter(re.findall(f"{name}=([^&]+)", address or "")), None)


def _links(page: dict) -> dict[str, Node]:
    links = [
        a
        for a in page["tree"].anchors()
        if "leads?key=" in a.get("href")
        and _get_query_param(a.get("href"), "type")
        and a.text
    ]
    return first_row_per_key(
        links, lambda link: _get_query_param(link.get("href"), "type")
    )


def _find_dashboard_frames(page: dict) -> list[Node]:
    return [
        frame for frame in page["tree"].find("iframe") if frame.get("id") == "myIframe"
    ]


def _find_navigation_targets(page: dict) -> dict[str, tuple]:
    targets = {}
    for position, node in enumerate(page["tree"].find("a", "button"), 1):
        in_menu = any(
            re.search("menu|nav", ancestor.get("class", ""))
            for ancestor in node.ancestors
        )
        if (
            "Leads" in node.text
            and (node.tag == "button" or "type=" not in node.get("href", ""))
            or (node.text == "Leads" and in_menu)
        ):
            targets.setdefault(
                "leads_menu", (position, node.tag, node.text, node.get("href"))
            )
        if "Export" in node.text and "Excel" in node.text:
            targets.setdefault(
                "export_button", (position, node.tag, node.text, node.get("href"))
            )
    return targets


def lead_link_catalog(folder: str) -> list[tuple]:
    return [
        (
            page["page_id"],
            lead_type,
            link.text,
            link.get("href"),
            _get_query_param(link.get("href"), "key"),
        )
        for page in _read_pages(folder)
        for lead_type, link in _links(page).items()
    ]


def page_keyword_links(folder: str) -> list[tuple]:
    return [
        (page["page_id"], position, anchor.get("href")[:100], anchor.tight_text[:50])
        for page in _read_pages(folder)
        for position, anchor in enumerate(page["tree"].anchors(), 1)
        if re.search("key=|download|export|leads", anchor.get("href").lower())
    ]


def page_action_buttons(folder: str) -> list[tuple]:
    return [
        (
            page["page_id"],
            position,
            node.tag,
            node.tight_text[:60],
            node.get("onclick", "N/A")[:100],
            node.get("href", "N/A")[:100],
        )
        + (
            "class" in node.attributes
            and bool(re.search("export|download", node.tight_text.lower())),
        )
        for page in _read_pages(folder)
        for position, node in enumerate(page["tree"].find("a", "button"), 1)
        if re.search(
            "export|download|datasheet|whitepaper|quotation|inquiry",
            node.tight_text.lower(),
        )
    ]


def login_hidden_fields(folder: str) -> list[tuple]:
    fields = {}
    for page in _read_pages(folder):
        for node in page["tree"].find("input"):
            is_hidden_form_field = node.get(
                "type", ""
            ).lower() == "hidden" and "form" in [
                ancestor.tag for ancestor in node.ancestors
            ]
            if is_hidden_form_field and node.get("name", "") not in (
                "",
                "email",
                "password",
            ):
                fields.setdefault(
                    (page["page_id"], node.get("name")), node.get("value", "")
                )
    return [(*key, value) for key, value in fields.items()]


def dashboard_iframe_keys(folder: str) -> list[tuple]:
    rows = []
    for page in _read_pages(folder):
        if page["page_kind"] == "panel":
            src = next(
                (frame.get("src") for frame in _find_dashboard_frames(page)), None
            )
            status = (
                "ok"
                if _get_query_param(src, "key")
                else "no_key" if _find_dashboard_frames(page) else "no_iframe"
            )
            rows.append((page["page_id"], status, src, _get_query_param(src, "key")))
    return rows


def page_navigation_targets(folder: str) -> list[tuple]:
    return [
        (page["page_id"], target, *details)
        for page in _read_pages(folder)
        for target, details in _find_navigation_targets(page).items()
    ]


def download_key_history(folder: str) -> list[tuple]:
    observations_by_group = defaultdict(list)
    for page in sorted(
        _read_pages(folder, "leads"), key=lambda page: page["fetched_at"]
    ):
        for lead_type, link in _links(page).items():
            if key := _get_query_param(link.get("href"), "key"):
                observations_by_group[page["account_id"], lead_type].append(
                    (key, page["fetched_at"])
                )
    periods = []
    for group_key, observations in observations_by_group.items():
        runs = [
            list(run)
            for _, run in groupby(observations, lambda observation: observation[0])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        periods += [
            (*group_key, version, *run[0], end_time, len(run))
            for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
        ]
    return periods


def _find_downloaded_file(listings: list[dict], page_id: int) -> str | None:
    snapshots = [
        listing
        for listing in listings
        if listing["page_id"] == page_id and listing["file_names"] is not None
    ]
    snapshots.sort(key=lambda snapshot: (snapshot["listed_at"], snapshot["listing_id"]))
    for snapshot in snapshots[1:]:
        new_files = [
            name
            for name in snapshot["file_names"]
            if name
            and name.endswith(".xlsx")
            and name not in snapshots[0]["file_names"]
        ]
        if (
            new_files
            and (snapshot["listed_at"] - snapshots[0]["listed_at"]).total_seconds() < 60
        ):
            return min(new_files)
    return None


def panel_export_walk(folder: str) -> list[tuple]:
    listings = read_rows(folder, "folder_listings")
    visits = defaultdict(lambda: defaultdict(list))
    rows = []
    for page in _read_pages(folder):
        visits[page["visit_id"]][page["page_kind"]] += (
            [page] if page["http_status"] == 200 else []
        )
    steps = (
        ("panel", _find_dashboard_frames, "no_iframe"),
        (
            "dashboard",
            lambda page: "leads_menu" in _find_navigation_targets(page),
            "no_menu",
        ),
        ("leads", _links, "no_links"),
    )
    for visit_id, pages in visits.items():
        if failures := [
            failure
            for kind, check, failure in steps
            if not (pages[kind] and check(pages[kind][0]))
        ]:
            rows.append((visit_id, "", None, failures[0], None))
            continue
        for lead_type, link in _links(pages["leads"][0]).items():
            page = next(
                (
                    page
                    for page in pages["lead_type"]
                    if page["url"].endswith(link.get("href"))
                ),
                None,
            )
            if page is None or "export_button" not in _find_navigation_targets(page):
                rows.append((visit_id, lead_type, link.text, "no_button", None))
            else:
                file_name = _find_downloaded_file(listings, page["page_id"])
                rows.append(
                    (
                        visit_id,
                        lead_type,
                        link.text,
                        "downloaded" if file_name else "timeout",
                        file_name,
                    )
                )
    return rows


def _responses_by_url(folder: str) -> dict[str, list[dict]]:
    by_url = defaultdict(list)
    for response in sorted(
        read_rows(folder, "download_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    ):
        by_url[response["url"]].append(response)
    return by_url


def _download_outcome(response: dict, lead_type: str) -> tuple:
    if response["http_status"] != 200:
        return response["response_id"], "http_error", None, None
    if (grid := workbook_grid(response["body"])) is None:
        return response["response_id"], "unreadable", None, None
    return (
        response["response_id"],
        "saved",
        f"{lead_type}_leads_{response['fetched_at'].date()}.csv",
        len(grid) - 1,
    )


def scrape_and_download(folder: str) -> list[tuple]:
    responses, rows = _responses_by_url(folder), []
    for page in _read_pages(folder, "panel"):
        hrefs = [
            anchor.get("href")
            for anchor in page["tree"].anchors()
            if "/leads?key=" in anchor.get("href")
        ]
        type_key_pairs = [
            (_get_query_param(href, "type"), _get_query_param(href, "key"))
            for href in hrefs
        ]
        for lead_type, key in dict(filter(all, type_key_pairs)).items():
            url, requested_at = DEFAULT_DOWNLOAD_PREFIX + key, page["fetched_at"]
            matching_responses = [
                row
                for row in responses[url]
                if row["fetched_at"] >= requested_at
                and row["fetched_at"].date() == requested_at.date()
            ]
            outcome = (
                _download_outcome(matching_responses[0], lead_type)
                if matching_responses
                else (None, "no_response", None, None)
            )
            rows.append((page["page_id"], lead_type, url, *outcome))
    return rows


def download_summary(folder: str) -> list[tuple]:
    row_counts_by_group = defaultdict(list)
    for route, download_job in (
        ("keyed", keyed_download),
        ("scraped", scrape_and_download),
    ):
        for _, lead_type, *_, row_count in download_job(folder):
            row_counts_by_group[route, lead_type].append(row_count)
    return [
        (
            *group_key,
            len(counts),
            len(counts) - counts.count(None),
            counts.count(None),
            sum(filter(None, counts)),
        )
        for group_key, counts in row_counts_by_group.items()
    ]


def keyed_download(folder: str) -> list[tuple]:
    responses, rows = _responses_by_url(folder), []
    for key_row in read_rows(folder, "lead_keys"):
        key_responses = (
            []
            if key_row["download_key"] is None
            else responses[DEFAULT_DOWNLOAD_PREFIX + key_row["download_key"]]
        )
        for day in {response["fetched_at"].date() for response in key_responses}:
            attempts = [
                response
                for response in key_responses
                if response["fetched_at"].date() == day
            ]
            successful = [
                response for response in attempts if response["http_status"] == 200
            ]
            outcome = (
                _download_outcome(successful[-1], key_row["lead_type"])
                if successful
                else (None, "http_error", None, None)
            )
            rows.append(
                (
                    key_row["account_id"],
                    key_row["lead_type"],
                    day,
                    len(attempts),
                    *outcome,
                )
            )
    return rows
