"""Reference implementations of the jobs that process downloaded files."""

from collections import Counter

from leadmill.fields import CONTACT_PROPERTIES, LEAD_FIELDS, SOURCED_FIELDS, US_STATES
from tests.plain.grids import csv_grid, workbook_grid
from tests.plain.leads import (
    clean,
    first_row_per_key,
    sort_master,
    key_of,
    grid_to_leads,
    source_type,
    stored_rows,
)
from tests.support.tables import read_rows

READERS = {".csv": csv_grid, ".xlsx": workbook_grid}


def read_files_by_extension(folder: str, extension: str) -> list[dict]:
    files = [
        file
        for file in read_rows(folder, "export_files")
        if file["file_name"].endswith(extension)
    ]
    return [file | {"grid": READERS[extension](file["content"])} for file in files]


def incoming_leads(files: list[dict]) -> list[dict]:
    return [
        lead | {"file_id": file["file_id"], "imported_at": "2026-01-01 09:00:00"}
        for file in sorted(files, key=lambda file: (file["file_name"], file["file_id"]))
        for lead in grid_to_leads(file["grid"] or [[]], file["file_name"])
    ]


def _non_empty_cells(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], row_no, col_no, file["grid"][0][col_no - 1], cell)
        for file in files
        for row_no, row in enumerate((file["grid"] or [])[1:], 1)
        for col_no, cell in enumerate(row, 1)
        if cell
    ]


def csv_export_scan(folder: str) -> list[tuple]:
    return _non_empty_cells(read_files_by_extension(folder, ".csv"))


def workbook_scan(folder: str) -> list[tuple]:
    return _non_empty_cells(read_files_by_extension(folder, ".xlsx"))


def export_file_validation(folder: str) -> list[tuple]:
    results = []
    for file in read_rows(folder, "export_files"):
        extension = next(
            (
                extension
                for extension in READERS
                if file["file_name"].endswith(extension)
            ),
            ".other",
        )
        metadata = (file["file_id"], extension[1:], source_type(file["file_name"]))
        if extension not in READERS:
            results.append((*metadata, "ignored", None, None))
        elif (grid := READERS[extension](file["content"])) is None:
            results.append((*metadata, "unreadable", None, None))
        else:
            leads = grid_to_leads(grid, file["file_name"])
            checks = {
                "no_email_column": {"User Email", "email"} & set(grid[0]),
                "no_rows": grid[1:],
                "no_leads": leads,
            }
            verdict = next(
                (verdict for verdict, present in checks.items() if not present), "ok"
            )
            results.append((*metadata, verdict, len(grid) - 1, len(leads)))
    return results


def workbooks_to_csv(folder: str) -> list[tuple]:
    return [
        (
            (file["file_id"], file["account_id"], "failed", None, None, None)
            if file["grid"] is None
            else (
                file["file_id"],
                file["account_id"],
                "converted",
                file["file_name"][:-5] + ".csv",
                len(file["grid"]) - 1,
                len(_non_empty_cells([file])),
            )
        )
        for file in read_files_by_extension(folder, ".xlsx")
    ]


def consolidate_master(folder: str) -> list[tuple]:
    master = first_row_per_key(
        stored_rows(folder) + incoming_leads(read_files_by_extension(folder, ".csv")),
        key_of,
    )
    return [tuple(lead[field] for field in LEAD_FIELDS) for lead in master.values()]


def consolidation_report(folder: str) -> list[tuple]:
    files = read_files_by_extension(folder, ".csv")
    existing = stored_rows(folder)
    incoming = incoming_leads(files)
    total = (
        len(first_row_per_key(existing + incoming, key_of))
        if incoming
        else len(existing)
    )
    input_counts = (
        len(files),
        sum(file["grid"] is None for file in files),
        len(existing),
        len(incoming),
    )
    inserted_keys = set(map(key_of, incoming)) - set(map(key_of, existing))
    return [
        (
            *input_counts,
            total,
            len(existing) + len(incoming) - total,
            total - len(existing),
            len(inserted_keys),
        )
    ]


def stream_folder_ingest(folder: str) -> list[tuple]:
    incoming = incoming_leads(
        read_files_by_extension(folder, ".csv")
        + read_files_by_extension(folder, ".xlsx")
    )
    master = first_row_per_key(stored_rows(folder) + incoming, key_of)
    return [
        tuple(lead[field] for field in (*SOURCED_FIELDS, "file_id"))
        for lead in master.values()
        if "file_id" in lead
    ]


def daily_lead_run(folder: str) -> list[tuple]:
    converted = [
        file | {"file_name": file["file_name"][:-5] + ".csv"}
        for file in read_files_by_extension(folder, ".xlsx")
        if file["grid"]
    ]
    overwritten = {(file["account_id"], file["file_name"]) for file in converted}
    remaining_csvs = [
        file
        for file in read_files_by_extension(folder, ".csv")
        if (file["account_id"], file["file_name"]) not in overwritten
    ]
    master = list(
        first_row_per_key(
            stored_rows(folder) + incoming_leads(converted + remaining_csvs), key_of
        ).values()
    )
    return _sync_contacts(folder, master)


def stream_downloads_to_crm(folder: str) -> list[tuple]:
    incoming = incoming_leads(
        read_files_by_extension(folder, ".csv")
        + read_files_by_extension(folder, ".xlsx")
    )
    appended = [
        lead
        for lead in first_row_per_key(stored_rows(folder) + incoming, key_of).values()
        if "file_id" in lead
    ]
    member_ids = {
        member["contact_id"]
        for member in read_rows(folder, "list_members")
        if member["list_id"] == "101"
    }
    return [
        (
            email,
            action,
            contact_id,
            new_lead_count,
            contact_id not in member_ids,
            *properties,
        )
        for email, action, contact_id, _, new_lead_count, *properties in _sync_contacts(
            folder, stored_rows(folder) + appended
        )
        if new_lead_count
    ]


def _sync_contacts(folder: str, master: list[dict]) -> list[tuple]:
    contacts = sorted(
        read_rows(folder, "crm_contacts"), key=lambda contact: contact["contact_id"]
    )
    contacts_by_email = first_row_per_key(contacts, lambda contact: contact["email"])
    lead_counts = Counter()
    new_lead_counts = Counter()
    for lead in sort_master(master):
        if email := clean(lead["email"]):
            contacts_by_email.setdefault(email, {}).update(_build_contact_payload(lead))
            lead_counts[email] += 1
            new_lead_counts[email] += "file_id" in lead
    return [
        (
            email,
            "updated" if "contact_id" in contacts_by_email[email] else "created",
            contacts_by_email[email].get("contact_id"),
            count,
            new_lead_counts[email],
        )
        + tuple(contacts_by_email[email].get(name) for name in CONTACT_PROPERTIES)
        for email, count in lead_counts.items()
    ]


def _build_contact_payload(lead: dict) -> dict:
    payload = {
        field: clean(lead[field])
        for field in ("company", "phone", "country", "city", "address")
    }
    payload["firstname"], _, payload["lastname"] = " ".join(
        lead["name"].split()
    ).partition(" ")
    payload["state" if clean(lead["state"]) in US_STATES else "state_region"] = clean(
        lead["state"]
    )
    return dict(filter(lambda item: item[1], payload.items()))
