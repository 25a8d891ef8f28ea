"""The jobs: station and district models, registry, loads, dashboards, quality checks, map layer, daily build."""
