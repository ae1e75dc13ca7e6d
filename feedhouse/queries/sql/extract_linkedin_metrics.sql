-- uses: export_records
WITH first_of_day AS (
    SELECT * FROM export_records
    WHERE feed = 'linkedin_metrics' AND day IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY run_date, account_id, file_name, day)
), newest AS (
    SELECT * FROM (SELECT *, unnest(headers) AS header FROM first_of_day)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, account_id, day, header ORDER BY modified_at DESC, file_name DESC
    ) = 1
), merged AS (
    SELECT run_date, account_id, day, map_from_entries(list((header, n[header]))) AS n
    FROM newest GROUP BY run_date, account_id, day
)
SELECT run_date, account_id, day AS metric_date,
    n['Impresiones (totales)'] AS impressions, n['Clics (totales)'] AS clicks,
    n['Reacciones (total)'] AS reactions, n['Comentarios (totales)'] AS comments,
    n['Veces compartido (total)'] AS shares, n['Tasa de interacción (total)'] AS engagement_rate,
    impressions * engagement_rate AS engagements,
    n['Total de seguidores'] AS followers_gained,
    n['Visualizaciones de la página general (total)'] AS general_page_views,
    n['Visitantes únicos de la página general (total)'] AS general_page_unique_visitors,
    n['Visualizaciones de la página de vida en la empresa (total)'] AS life_page_views,
    n['Visitantes únicos de la página de vida en la empresa (total)'] AS life_page_unique_visitors,
    n['Visualizaciones de la página de empleo (total)'] AS jobs_page_views,
    n['Visitantes únicos de la página de empleo (total)'] AS jobs_page_unique_visitors,
    n['Visualizaciones de la página en total (ordenador)'] AS page_views_desktop,
    n['Visualizaciones de la página en total (móvil)'] AS page_views_mobile,
    n['Visualizaciones de la página en total (total)'] AS page_views,
    n['Visitantes únicos en total (ordenador)'] AS unique_visitors_desktop,
    n['Visitantes únicos en total (móvil)'] AS unique_visitors_mobile,
    n['Visitantes únicos en total (total)'] AS unique_visitors
FROM merged
