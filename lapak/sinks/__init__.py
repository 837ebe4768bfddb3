"""Writing report extracts: plain CSV, fully quoted BI files, dashboard bundles."""
