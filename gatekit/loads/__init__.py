"""Load and repair the staging and warehouse tables."""
