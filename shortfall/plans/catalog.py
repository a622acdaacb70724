"""Every named job of the package, for the command line and for callers that pick by name.

Each job takes ``(spark, tables_folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pathlib import Path

from shortfall.plans import dashboard, maintenance, reports, visits

SQL_DIR = Path(__file__).with_name("sql")

JOBS = {
    "assembler_flags": dashboard.assembler_flags,
    "assembly_pick_class": reports.assembly_pick_class,
    "visit_labels": visits.visit_labels,
    "dimension_listing": maintenance.dimension_listing,
    "staff_admin_listing": maintenance.staff_admin_listing,
    "total_stats": dashboard.total_stats,
    "assembler_stats": dashboard.assembler_stats,
    "filtered_assembler_stats": dashboard.filtered_assembler_stats,
    "department_stats": dashboard.department_stats,
    "approx_department_reach": dashboard.approx_department_reach,
    "department_flags": dashboard.department_flags,
    "top_missing_products": dashboard.top_missing_products,
    "product_frequency": dashboard.product_frequency,
    "repeated_products": dashboard.repeated_products,
    "repeated_product_details": dashboard.repeated_product_details,
    "daily_stats": dashboard.daily_stats,
    "hourly_stats": dashboard.hourly_stats,
    "forecast_short_lines": dashboard.forecast_short_lines,
    "short_together": dashboard.short_together,
    "daily_trend": dashboard.daily_trend,
    "critical_by_department": dashboard.critical_by_department,
    "critical_by_assembler": dashboard.critical_by_assembler,
    "critical_by_product": dashboard.critical_by_product,
    "critical_by_time": dashboard.critical_by_time,
    "critical_total": dashboard.critical_total,
    "products_in_scope": dashboard.products_in_scope,
    "assemblies_with_department": dashboard.assemblies_with_department,
    "chart_daily_assemblies": dashboard.chart_daily_assemblies,
    "chart_assembler_performance": dashboard.chart_assembler_performance,
    "chart_department_distribution": dashboard.chart_department_distribution,
    "chart_missing_trend": dashboard.chart_missing_trend,
    "chart_series": dashboard.chart_series,
    "dashboard_document": dashboard.dashboard_document,
    "shortage_table": reports.shortage_table,
    "table_page": reports.table_page,
    "table_totals": reports.table_totals,
    "scoped_assemblers": reports.scoped_assemblers,
    "scoped_zones": reports.scoped_zones,
    "departments_numeric": reports.departments_numeric,
    "departments_lexical": reports.departments_lexical,
    "all_assemblers": reports.all_assemblers,
    "assembly_detail": reports.assembly_detail,
    "record_labels": reports.record_labels,
    "product_thumbnails": reports.product_thumbnails,
    "line_severity": reports.line_severity,
    "derive_shortage": reports.derive_shortage,
    "refresh_assembly_metrics": reports.refresh_assembly_metrics,
    "export_job": reports.export_job,
    "nested_assemblies": reports.nested_assemblies,
    "export_column_widths": reports.export_column_widths,
    "duplicate_assemblies": maintenance.duplicate_assemblies,
    "duplicate_products": maintenance.duplicate_products,
    "dedup_assemblies": maintenance.dedup_assemblies,
    "dedup_products": maintenance.dedup_products,
    "set_product_blacklist": maintenance.set_product_blacklist,
    "delete_products": maintenance.delete_products,
    "delete_cascade_assemblies": maintenance.delete_cascade_assemblies,
    "delete_cascade_locations": maintenance.delete_cascade_locations,
    "delete_set_null_staff": maintenance.delete_set_null_staff,
    "delete_staff_users": maintenance.delete_staff_users,
    "bulk_update_staff": maintenance.bulk_update_staff,
    "patch_profiles": maintenance.patch_profiles,
    "edit_records": maintenance.edit_records,
    "apply_admin_actions": maintenance.apply_admin_actions,
    "change_history": maintenance.change_history,
    "staff_directory": maintenance.staff_directory,
    "staff_listing": maintenance.staff_listing,
    "staff_facets": maintenance.staff_facets,
    "staff_presence": maintenance.staff_presence,
    "dimension_counts": maintenance.dimension_counts,
    "location_labels": maintenance.location_labels,
    "touch_last_activity": maintenance.touch_last_activity,
    "search_assemblies": maintenance.search_assemblies,
    "search_products": maintenance.search_products,
    "search_staff": maintenance.search_staff,
    "search_locations": maintenance.search_locations,
    "visit_log": visits.visit_log,
    "audit_stored_rows": maintenance.audit_stored_rows,
    "unify_assemblers": maintenance.unify_assemblers,
    "daily_page_usage": visits.daily_page_usage,
    "visit_listing_page": visits.visit_listing_page,
    "search_visits": visits.search_visits,
}


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when there is one."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
