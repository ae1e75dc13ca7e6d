-- uses: export_records
SELECT run_date, account_id, row_no, day AS posted_at,
    t['Título de la publicación'] AS post_text, t['Enlace de la publicación'] AS post_url,
    t['Tipo de publicación'] AS post_type, t['Nombre de la campaña'] AS campaign_name,
    t['Anunciado por'] AS posted_by, t['Fecha de inicio de campaña'] AS campaign_start_date,
    t['Fecha de finalización de campaña'] AS campaign_end_date, t['Público'] AS audience,
    t['Tipo de contenido'] AS content_type,
    n['Impresiones'] AS impressions, n['Visualizaciones'] AS views,
    n['Visualizaciones fuera del sitio'] AS offsite_views, n['Clics'] AS clicks,
    n['Porcentaje de clics'] AS click_through_rate, n['Recomendaciones'] AS reactions,
    n['Comentarios'] AS comments, n['Veces compartido'] AS shares,
    n['Seguidores'] AS followers_gained, n['Tasa de interacción'] AS engagement_rate,
    round_even(impressions * engagement_rate * 10, 0) / 10 AS engagements
FROM export_records
WHERE feed = 'linkedin_posts' AND day IS NOT NULL
