"""Models trained on telemetry: modem failure risk, load forecasts and daily load shapes."""
