-- The headers that LinkedIn's daily sheets should have between them.
SELECT unnest([
    'Fecha', 'Impresiones (totales)', 'Clics (totales)', 'Reacciones (total)',
    'Comentarios (totales)', 'Veces compartido (total)', 'Tasa de interacción (total)',
    'Total de seguidores'
]) AS header
UNION ALL
SELECT format('{} de la página {} (total)', measure, page)
FROM unnest(['Visualizaciones', 'Visitantes únicos']) AS measures (measure),
    unnest(['general', 'de vida en la empresa', 'de empleo']) AS pages (page)
UNION ALL
SELECT format('{} en total ({})', measure, device)
FROM unnest(['Visualizaciones de la página', 'Visitantes únicos']) AS measures (measure),
    unnest(['ordenador', 'móvil', 'total']) AS devices (device)
