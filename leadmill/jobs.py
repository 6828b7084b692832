"""Registry of the jobs available from the command line."""

from leadmill.connectors import crm as live_crm
from leadmill.connectors import portal as live_portal
from leadmill.connectors import spreadsheets
from leadmill.models import (
    audiences,
    contact_match,
    header_fields,
    propensity,
    recommendations,
)
from leadmill.plans import daily_run
from leadmill.plans.crm import call_log, lists, master_sync, profiles, sheet_sync
from leadmill.plans.exports import archive, files, rows
from leadmill.plans.marketing import engagement, segments
from leadmill.plans.master import (
    append,
    audit,
    consolidate,
    dedup,
    estimates,
    publish,
    takeover,
    writeback,
)
from leadmill.plans.matching import companies, people
from leadmill.plans.portal import downloads, keys, pages, sign_ins, visits
from leadmill.streaming import crm as crm_streams
from leadmill.streaming import folders, leads

JOBS = (
    daily_run.daily_lead_run,
    downloads.scrape_and_download,
    downloads.keyed_download,
    downloads.download_summary,
    keys.download_key_history,
    keys.stale_configured_keys,
    pages.lead_link_catalog,
    pages.page_keyword_links,
    pages.page_action_buttons,
    pages.login_hidden_fields,
    pages.dashboard_iframe_keys,
    pages.page_navigation_targets,
    sign_ins.visit_signin_outcome,
    visits.new_download_detection,
    visits.panel_export_walk,
    archive.raw_export_archive,
    files.csv_export_scan,
    files.workbook_scan,
    files.workbook_lead_dates,
    files.export_file_validation,
    files.workbooks_to_csv,
    files.download_retention,
    rows.lead_normalize,
    rows.lead_rejects,
    rows.leads_per_file,
    rows.header_census,
    append.master_append_new,
    append.master_daily_backfill,
    audit.source_type_summary,
    audit.master_key_conflicts,
    audit.master_field_quality,
    audit.export_master_reconcile,
    audit.sheet_master_drift,
    consolidate.consolidate_master,
    consolidate.consolidation_report,
    dedup.lead_dedup_exact,
    dedup.lead_dedup_day,
    estimates.approx_segment_reach,
    estimates.approx_import_lag,
    estimates.frequent_lead_values,
    publish.publish_master_sheet,
    takeover.import_master_csv,
    writeback.sheet_edits_writeback,
    call_log.crm_run_report,
    call_log.crm_retry_queue,
    call_log.list_add_requests,
    call_log.lead_to_crm_delay,
    lists.static_list_enrol,
    lists.active_list_refresh,
    master_sync.sync_master_to_crm,
    master_sync.contact_properties,
    master_sync.crm_upsert_plan,
    master_sync.crm_property_changes,
    master_sync.crm_delivery_outbox,
    profiles.contact_latest_profile,
    profiles.crm_import_file,
    profiles.crm_duplicate_contacts,
    sheet_sync.sheet_contacts_read,
    sheet_sync.sheet_contact_properties,
    sheet_sync.sync_sheet_to_crm,
    sheet_sync.sheet_delivery_outbox,
    sheet_sync.sheet_sync_report,
    engagement.contact_engagement,
    engagement.weekly_lead_trend,
    engagement.contact_cohorts,
    engagement.quote_attribution,
    segments.lead_segments,
    segments.lead_geography,
    segments.company_engagement,
    segments.resource_co_interest,
    companies.company_name_groups,
    companies.similar_company_names,
    people.contact_identity_clusters,
    crm_streams.stream_crm_upsert,
    crm_streams.stream_rate_limit_episodes,
    folders.stream_folder_ingest,
    folders.stream_downloads_to_crm,
    leads.stream_redelivery_dedup,
    leads.stream_fresh_leads,
    leads.stream_daily_source_counts,
    audiences.engagement_clusters,
    contact_match.contact_match_model,
    header_fields.header_field_model,
    propensity.quote_propensity,
    recommendations.resource_recommendations,
    live_crm.crm_live_delivery,
    live_portal.portal_live_fetch,
    spreadsheets.sheet_live_publish,
    spreadsheets.sheet_live_fetch,
)
