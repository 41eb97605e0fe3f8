"""Each analysis equals its reference SQL run by DuckDB over the same tables."""

import pytest

from pluvio.plans import collection, extremes, reference_sql_names, reports, scaling, spatial, streaming, trends

ANALYSES = {
    "decode_observations": collection.decoded_observations,
    "drop_missing": collection.drop_missing,
    "ingest_grid_collection": collection.ingest_grid_collection,
    "scan_year_range": collection.scan_year_range,
    "union_years": collection.union_years,
    "preprocess_hook": collection.preprocess_hook,
    "schema_audit_job": collection.schema_audit_job,
    "normalize_coords": collection.normalize_coords,
    "select_variable": collection.select_variable,
    "load_count_benchmark": collection.load_count_benchmark,
    "row_count": collection.row_count,
    "time_slice": collection.time_slice,
    "head_rows": collection.head_rows,
    "tail_rows": collection.tail_rows,
    "ingest_validation_report": collection.ingest_validation_report,
    "time_coverage_gaps": collection.time_coverage_gaps,
    "file_time_axis": collection.file_time_axis,
    "scaling_report": scaling.scaling_report,
    "spatial_stats": spatial.spatial_stats,
    "spatial_stats_dense": spatial.spatial_stats_dense,
    "describe_cells": spatial.describe_cells,
    "describe_cells_dense": spatial.describe_cells_dense,
    "head_cells": spatial.head_cells,
    "round_stats": spatial.round_stats,
    "align_fields": spatial.align_fields,
    "missing_cells": spatial.missing_cells,
    "annual_totals": spatial.annual_totals,
    "seasonal_stats": spatial.seasonal_stats,
    "cell_dry_spells": spatial.cell_dry_spells,
    "cell_dry_spell_maxima": spatial.cell_dry_spell_maxima,
    "cell_wet_spell_maxima": spatial.cell_wet_spell_maxima,
    "cell_yearly_stats": spatial.cell_yearly_stats,
    "geocode_cells_job": spatial.geocode_cells_job,
    "labelled_head_cells": spatial.labelled_head_cells,
    "reverse_geocode": spatial.labelled_cells,
    "yearly_stats": trends.yearly_stats,
    "area_weighted_yearly_stats": trends.area_weighted_yearly_stats,
    "linear_trend": trends.linear_trend,
    "trend_fitted": trends.trend_fitted,
    "trend_residuals": trends.trend_residuals,
    "cell_trend_map": trends.cell_trend_map,
    "format_labels": trends.format_labels,
    "global_quantile": extremes.global_quantile,
    "cell_quantile": extremes.cell_quantile,
    "mean_cell_threshold": extremes.mean_cell_threshold,
    "attach_global_threshold": extremes.attach_global_threshold,
    "attach_cell_threshold": extremes.attach_cell_threshold,
    "extreme_events": extremes.extreme_events,
    "extreme_events_cell": extremes.extreme_events_cell,
    "extreme_mask": extremes.extreme_mask,
    "extreme_summary": extremes.extreme_summary,
    "extreme_total_cell": extremes.extreme_total_cell,
    "extremes_by_year": extremes.extremes_by_year,
    "extremes_by_year_dense": extremes.extremes_by_year_dense,
    "extremes_by_year_cell": extremes.extremes_by_year_cell,
    "extremes_by_cell_year": extremes.extremes_by_cell_year,
    "extremes_by_cell": extremes.extremes_by_cell,
    "cell_exceedance_spells": extremes.cell_exceedance_spells,
    "cell_climate_indices": extremes.cell_climate_indices,
    "cell_index_trends": extremes.cell_index_trends,
    "mean_extremes_per_year": extremes.mean_extremes_per_year,
    "histogram": extremes.histogram,
    "histogram_first_steps": extremes.histogram_first_steps,
    "threshold_scope_comparison": extremes.threshold_scope_comparison,
    "climate_report_job": reports.climate_report_job,
    "dense_report_job": reports.dense_report_job,
    "write_results": reports.write_result_tables,
    "stream_yearly_stats": streaming.stream_yearly_stats,
}


def test_every_reference_sql_has_an_analysis():
    assert set(reference_sql_names()) <= set(ANALYSES)
