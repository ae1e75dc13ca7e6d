"""The four export layouts: their source file kinds and header-to-column mappings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from feedhouse.functions.dates import parse_linkedin_date, parse_x_date


@dataclass(frozen=True)
class Layout:
    """Schema of one table in an export. ``sheet`` is a zero-based index, or ``None`` for CSV."""

    feed: str
    file_kinds: tuple[str, ...]
    sheet: int | None
    date_header: str
    date_column: str
    parse_date: Callable[[Column], Column]
    texts: Mapping[str, str]
    measures: Mapping[str, str]

    @property
    def headers(self) -> list[str]:
        """Every header that the export is expected to have."""
        return [self.date_header, *self.texts, *self.measures]


# The headers below match the platform exports exactly; LinkedIn's are in Spanish.
# On X, "Reposts" are what other channels call shares, while "Shares" counts sends.
X_METRICS = Layout(
    feed="x_metrics",
    file_kinds=("overview",),
    sheet=None,
    date_header="Date",
    date_column="metric_date",
    parse_date=parse_x_date,
    texts={},
    measures={
        "Impressions": "impressions",
        "Likes": "reactions",
        "Engagements": "engagements",
        "Bookmarks": "bookmarks",
        "Shares": "times_sent",
        "Reposts": "shares",
        "Replies": "comments",
        "New follows": "followers_gained",
        "Unfollows": "unfollows",
        "Profile visits": "profile_visits",
        "Create Post": "posts_created",
        "Video views": "video_views",
        "Media views": "media_views",
        "Views": "views",
        "Watch Time (ms)": "watch_time_ms",
        "Average Watch Time (ms)": "avg_watch_time_ms",
        "Completion Rate": "completion_rate",
        "Estimated Revenue": "estimated_revenue",
    },
)

X_POSTS = Layout(
    feed="x_posts",
    file_kinds=("posts",),
    sheet=None,
    date_header="Date",
    date_column="posted_at",
    parse_date=parse_x_date,
    texts={
        "Post id": "platform_post_id",
        "Post text": "post_text",
        "Post Link": "post_url",
    },
    measures={
        "Impressions": "impressions",
        "Likes": "reactions",
        "Engagements": "engagements",
        "Bookmarks": "bookmarks",
        "Shares": "times_sent",
        "New follows": "followers_gained",
        "Replies": "comments",
        "Reposts": "shares",
        "Profile visits": "profile_visits",
        "Detail Expands": "detail_expands",
        "URL Clicks": "url_clicks",
        "Hashtag Clicks": "hashtag_clicks",
        "Permalink Clicks": "permalink_clicks",
    },
)

LINKEDIN_METRICS = Layout(
    feed="linkedin_metrics",
    file_kinds=("content", "other"),
    sheet=0,
    date_header="Fecha",
    date_column="metric_date",
    parse_date=parse_linkedin_date,
    texts={},
    measures={
        # Content workbook.
        "Impresiones (totales)": "impressions",
        "Clics (totales)": "clicks",
        "Reacciones (total)": "reactions",
        "Comentarios (totales)": "comments",
        "Veces compartido (total)": "shares",
        "Tasa de interacción (total)": "engagement_rate",
        # Followers workbook. Despite its name, the column holds the daily follower gain.
        "Total de seguidores": "followers_gained",
        # Visitors workbook.
        "Visualizaciones de la página general (total)": "general_page_views",
        "Visitantes únicos de la página general (total)": "general_page_unique_visitors",
        "Visualizaciones de la página de vida en la empresa (total)": "life_page_views",
        "Visitantes únicos de la página de vida en la empresa (total)": "life_page_unique_visitors",
        "Visualizaciones de la página de empleo (total)": "jobs_page_views",
        "Visitantes únicos de la página de empleo (total)": "jobs_page_unique_visitors",
        "Visualizaciones de la página en total (ordenador)": "page_views_desktop",
        "Visualizaciones de la página en total (móvil)": "page_views_mobile",
        "Visualizaciones de la página en total (total)": "page_views",
        "Visitantes únicos en total (ordenador)": "unique_visitors_desktop",
        "Visitantes únicos en total (móvil)": "unique_visitors_mobile",
        "Visitantes únicos en total (total)": "unique_visitors",
    },
)

LINKEDIN_POSTS = Layout(
    feed="linkedin_posts",
    file_kinds=("content",),
    sheet=1,
    date_header="Fecha de creación",
    date_column="posted_at",
    parse_date=parse_linkedin_date,
    texts={
        "Título de la publicación": "post_text",
        "Enlace de la publicación": "post_url",
        "Tipo de publicación": "post_type",
        "Nombre de la campaña": "campaign_name",
        "Anunciado por": "posted_by",
        "Fecha de inicio de campaña": "campaign_start_date",
        "Fecha de finalización de campaña": "campaign_end_date",
        "Público": "audience",
        "Tipo de contenido": "content_type",
    },
    measures={
        "Impresiones": "impressions",
        "Visualizaciones": "views",
        "Visualizaciones fuera del sitio": "offsite_views",
        "Clics": "clicks",
        "Porcentaje de clics": "click_through_rate",
        "Recomendaciones": "reactions",
        "Comentarios": "comments",
        "Veces compartido": "shares",
        "Seguidores": "followers_gained",
        "Tasa de interacción": "engagement_rate",
    },
)

LAYOUTS = {
    layout.feed: layout
    for layout in (X_METRICS, X_POSTS, LINKEDIN_METRICS, LINKEDIN_POSTS)
}
