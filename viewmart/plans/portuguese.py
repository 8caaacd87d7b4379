"""Portuguese table and column aliases, for analysts who write SQL in the same language as the data."""

from viewmart.model import DIM_DATE, DIM_DEVICE, DIM_TITLE, DIM_USER, FACT_VIEW
from viewmart.star import Star

# Portuguese table and column names. Column names are positional and must follow the table's column order.
PORTUGUESE_NAMES = {
    DIM_USER: ("dim_usuarios", "id nome idade pais plano data_cadastro"),
    DIM_TITLE: (
        "dim_titulos",
        "id titulo tipo genero ano_lancamento duracao_min classificacao",
    ),
    DIM_DEVICE: ("dim_dispositivos", "id tipo_dispositivo sistema_operacional"),
    DIM_DATE: ("dim_tempo", "id data dia_semana mes ano trimestre fim_de_semana"),
    FACT_VIEW: (
        "fato_visualizacoes",
        "id usuario_id titulo_id dispositivo_id tempo_id minutos_assistidos completou avaliacao",
    ),
}


def register_portuguese_names(star: Star) -> None:
    """Register the five tables as temporary views with Portuguese table and column names."""
    for table, (name, columns) in PORTUGUESE_NAMES.items():
        star.table(table).select(*table.columns).toDF(
            *columns.split()
        ).createOrReplaceTempView(name)
