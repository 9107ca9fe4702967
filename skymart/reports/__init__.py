"""The eight standard reports, report publishing, summary tables and exports."""
