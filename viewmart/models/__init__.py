"""Statistical models. Predictive models hold out the most recent days, so their output doubles as a backtest."""
