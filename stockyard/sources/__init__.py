"""Readers and writers: landed inputs, staged files, warehouse tables and exports."""
